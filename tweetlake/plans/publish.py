"""Publishing a copy of the archive that does not tell who posted."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlake.functions.text import mask_handles
from tweetlake.operators.activity import with_country

#: Which of a tweet's rows is published: the one with the largest values in this order, nulls lowest.
ROW_ORDER = ["extracted_at", "row_id", "user_id", "created_at", "language", "location", "text", "retweet_count", "favourite_count"]


def pseudonym(spark: SparkSession, value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of ``value`` as text under ``secret``, in hexadecimal; null for null.

    The padded keys come from a subquery, so that neither query plans nor
    event logs show them.
    """
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    pads = spark.createDataFrame([(bytearray(b ^ 0x36 for b in block), bytearray(b ^ 0x5C for b in block))], "inner binary, outer binary")
    inner, outer = (pads.select(c).scalar() for c in ("inner", "outer"))
    digest = F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256)
    return F.sha2(F.concat(outer, F.unhex(digest)), 256)


def publish_archive(tweets: DataFrame, aliases: DataFrame, secret: bytes, path: str) -> DataFrame:
    """Write one row per tweet without its author to the new folder ``path``, and read it back.

    ``author`` is a pseudonym that only holders of ``secret`` can derive from
    a user id; the same secret gives the same pseudonyms in later copies.
    Handles in the texts become ``@user``.  Rows are ordered by what is
    published, so that their order tells nothing more.
    """
    if not secret:
        raise ValueError("a secret is required")
    spark = tweets.sparkSession
    best = tweets.where("tweet_id IS NOT NULL").groupBy("tweet_id").agg(F.max(F.struct(*ROW_ORDER)).alias("best")).select("best.*")
    copy = with_country(best, aliases).select(
        pseudonym(spark, F.col("user_id"), secret).alias("author"), F.to_date("created_at").alias("day"), "language", "country",
        mask_handles(F.col("text")).alias("text"), "retweet_count", "favourite_count")
    copy.sortWithinPartitions(*copy.columns).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
