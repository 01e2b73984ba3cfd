"""Keeping each new tweet once, from its earliest extraction, as landing records stream in.

The table of new tweets is the stream's only memory: a row keeps the place it
was read from, and a micro-batch is merged into it.  An extraction earlier
than the one stored replaces it where it lies; other known tweets change
nothing.  So ids stay known across restarts, the order of arrival does not
matter, and a micro-batch that runs again finds its work done.

Tweets stored elsewhere when the stream first starts are not new.  Their ids
are written down then, so later loads do not change what counts as new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tweetlake.operators import conform
from tweetlake.operators.normalize import stored_among
from tweetlake.schemas import TWEET_NAMES, TWEETS
from tweetlake.session import bounded_broadcast, cut_lineage, path_exists

_PLACE = ["file_path", "line_no"]
_KEY = ["extracted_at", *_PLACE]
_STORED = f"{TWEETS}, file_path string, line_no long, batch_id long"


def _earliest(records: DataFrame) -> DataFrame:
    """Each tweet's earliest accepted extraction among ``records``, with the place it was read from."""
    accepted = conform.accepted_records(records).where(F.col("tweet_id").isNotNull())
    key = F.struct(*_KEY, F.struct(*TWEET_NAMES).alias("tweet"))
    return accepted.groupBy("tweet_id").agg(F.min(key).alias("e")).select("e.tweet.*", *[f"e.{c}" for c in _PLACE])


def _read(spark: SparkSession, table: str) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], _STORED)
    return spark.read.schema(_STORED).parquet(table)


def _merge(batch: DataFrame, batch_id: int, known: str, table: str) -> None:
    """Bring a micro-batch's new or earlier extractions into the table."""
    spark = batch.sparkSession
    found = cut_lineage(_earliest(batch))
    known_ids = spark.read.schema("tweet_id long").parquet(known)
    fresh = found.join(stored_among(known_ids, found), "tweet_id", "left_anti")
    stored = _read(spark, table)
    old = stored.join(bounded_broadcast(found.select("tweet_id")), "tweet_id").select(
        "tweet_id", F.struct(*_KEY).alias("old"), F.col("batch_id").alias("home"))
    changes = cut_lineage(fresh.join(old, "tweet_id", "left").where(F.col("old").isNull() | (F.struct(*_KEY) < F.col("old")))
                          .withColumn("batch_id", F.coalesce("home", F.lit(batch_id))).drop("old", "home"))
    parts = [r.batch_id for r in changes.select("batch_id").distinct().collect()]
    kept = stored.where(F.col("batch_id").isin(parts)).join(changes.select("tweet_id"), "tweet_id", "left_anti")
    # Checkpointed, as the parts that it reads are those that it replaces.
    merged = cut_lineage(changes.unionByName(kept))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table))


def stream_new_tweets(spark: SparkSession, records: DataFrame, stored: DataFrame, table: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the tweets of a stream of raw landing records that ``stored`` lacks in the table at ``table``."""
    known = f"{checkpoint.rstrip('/')}_known_ids"
    if not path_exists(spark, f"{known}/_SUCCESS"):
        stored.select("tweet_id").where("tweet_id IS NOT NULL").distinct().write.mode("overwrite").parquet(known)
    writer = (records.writeStream.foreachBatch(lambda batch, batch_id: _merge(batch, batch_id, known, table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def new_tweets_table(spark: SparkSession, table: str) -> DataFrame:
    """The new tweets so far, one row each."""
    return _read(spark, table).select(*TWEET_NAMES)
