"""Small hand-built frames for edge-case tests."""

import datetime as dt

from tweetlake.schemas import WIDE_NAMES, WIDE_SCHEMA

T0 = dt.datetime(2024, 2, 25, 0, 0, 0)


def wide_rows(spark, rows, partitions=None):
    """A wide-table frame from dicts; unnamed columns are null."""
    data = [tuple(r.get(c) for c in WIDE_NAMES) for r in rows]
    df = spark.createDataFrame(data, WIDE_SCHEMA)
    return df.repartition(partitions) if partitions else df


def request_rows(spark, rows):
    cols = ["request_id", "seq", "op", "principal", "credential_digest", "tweet_id", "username",
            "text", "location", "language", "favourite_count", "requested_at"]
    schema = ("request_id string, seq bigint, op string, principal string, credential_digest string, "
              "tweet_id string, username string, text string, location string, language string, "
              "favourite_count bigint, requested_at timestamp")
    data = [tuple(r.get(c, T0 if c == "requested_at" else None) for c in cols) for r in rows]
    return spark.createDataFrame(data, schema)


def admin_rows(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, principal string, credential_digest string")
