"""Comparing landing dumps, the ledger and the stored tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlake.operators.conform import accepted_records
from tweetlake.operators.normalize import stored_among
from tweetlake.session import cut_lineage


def reconcile_loads(records: DataFrame, ledger: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per file named in the landing ``records`` or the ``ledger``.

    Returns ``file_name``; ``in_landing``; ``n_ledger_entries``; ``n_tweets``,
    the distinct tweets among its accepted records; and ``n_stored``, how many
    of them ``stored`` has.  So a file with an entry and nothing stored was
    recorded without its data, and one with stored tweets and no entry was
    loaded but not recorded.
    """
    tweets = cut_lineage(accepted_records(records).select("file_path", "tweet_id").distinct())
    found = stored_among(stored, tweets).withColumn("stored", F.lit(1))
    held = tweets.join(found, "tweet_id", "left").groupBy("file_path").agg(
        F.count("tweet_id").alias("n_tweets"), F.count("stored").alias("n_stored"))
    landed = records.select("file_path").distinct().join(held, "file_path", "left").withColumn("in_landing", F.lit(True))
    entries = ledger.where("file_name IS NOT NULL").groupBy(F.col("file_name").alias("file_path")).agg(F.count(F.lit(1)).alias("n_ledger_entries"))
    counts = ["n_ledger_entries", "n_tweets", "n_stored"]
    return landed.join(entries, "file_path", "full").select(
        F.col("file_path").alias("file_name"), F.coalesce("in_landing", F.lit(False)).alias("in_landing"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
