"""Applying admin change requests continuously as they arrive.

Each micro-batch keeps the requests whose id has no status yet (retries of
processed requests are ignored), applies them to the wide table exactly as
the batch job does, and writes their statuses under the batch id.  The
batch's outcomes are written before the table changes and its added rows
are tagged with the batch, so a batch replayed after a crash at any point
reuses its outcomes and rewrites the same partitions: exactly once.

However the requests are split into micro-batches, they end like one batch:
an add is a duplicate if its tweet was stored when the stream first started,
and updates and deletes that came before an add apply to it all the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tweetlake.plans.changes import apply_requests
from tweetlake.plans.warehouse import read_wide_table
from tweetlake.session import path_exists


_OUTCOMES = ("request_id string, seq long, op string, status string, tweet_id long, username string, text string, "
             "location string, language string, favourite_count long, batch_id long")


def _apply(batch: DataFrame, batch_id: int, admins: DataFrame, table_path: str,
           status_dir: str, spark: SparkSession) -> None:
    log = f"{status_dir.rstrip('/')}_outcomes"
    earlier = spark.createDataFrame([], _OUTCOMES)
    if path_exists(spark, log):
        # This batch's own outcomes may be there from an interrupted run.
        earlier = spark.read.schema(_OUTCOMES).parquet(log).where(F.col("batch_id") < batch_id)
    first = batch.dropDuplicates(["request_id"]).join(earlier.select("request_id"), "request_id", "left_anti")
    statuses = apply_requests(spark, table_path, first, admins, batch_tag=f"requests/batch-{batch_id}",
                              outcomes_path=f"{log}/batch_id={batch_id}", earlier=earlier,
                              known_ids=spark.read.schema("tweet_id long").parquet(f"{status_dir.rstrip('/')}_known_ids"))
    (statuses.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(status_dir))


def stream_apply_requests(spark: SparkSession, requests: DataFrame, admins: DataFrame,
                          table_path: str, status_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start applying a stream of requests to the wide table at ``table_path``."""
    known = f"{status_dir.rstrip('/')}_known_ids"
    if not path_exists(spark, f"{known}/_SUCCESS"):
        stored = read_wide_table(spark, table_path).select("tweet_id").where("tweet_id IS NOT NULL")
        stored.distinct().write.mode("overwrite").parquet(known)
    writer = (requests.writeStream
              .foreachBatch(lambda df, bid: _apply(df, bid, admins, table_path, status_dir, spark))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def request_statuses(spark: SparkSession, status_dir: str) -> DataFrame:
    """One status per request id: the first one written."""
    log = spark.read.parquet(status_dir)
    first = log.groupBy("request_id").agg(F.min(F.struct("batch_id", "status", "tweet_id")).alias("s"))
    return first.select("request_id", F.col("s.status").alias("status"),
                        F.col("s.tweet_id").alias("tweet_id"))
