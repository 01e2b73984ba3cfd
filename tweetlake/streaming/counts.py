"""Running counts over a stream of wide-table rows, kept in checkpointed state.

The aggregation state holds one counter per key.  Each micro-batch emits the
keys it changed (update mode), and the sink appends them with the batch id to
a log.  The current counts are the log's latest row per key; a replayed batch
rewrites its own batch partition with the same values.  The log grows by the
keys each batch changes; ``current_counts`` written to a new table is its
compacted form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tweetlake.functions.hashtags import parse_hashtags
from tweetlake.streaming import NO_FILE_TOO_OLD


def table_stream(spark: SparkSession, source_dir: str, schema,
                 files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of a table as they arrive in ``source_dir``.

    By default each micro-batch takes every file that has arrived, so files
    are read in parallel; ``files_per_batch`` caps a batch's size.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", NO_FILE_TOO_OLD)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def language_counts(rows: DataFrame) -> DataFrame:
    """Streaming ``language, COUNT(language)``; the null language keeps frequency 0."""
    return rows.groupBy("language").agg(F.count("language").alias("frequency"))


def hashtag_counts(rows: DataFrame) -> DataFrame:
    """Streaming count of parsed tag entries per tag text."""
    tags = rows.select(F.explode(parse_hashtags(F.col("hashtags"))).alias("e")).select(
        F.col("e.text").alias("tag")
    )
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("frequency"))


def _append_updates(batch: DataFrame, batch_id: int, log_dir: str) -> None:
    (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(log_dir))


def run_counts(counts: DataFrame, log_dir: str, checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Start a running count whose changed keys go to ``log_dir`` each micro-batch."""
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: _append_updates(df, bid, log_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_counts(spark: SparkSession, log_dir: str, key: str) -> DataFrame:
    """The latest count per key from a running-count log."""
    log = spark.read.parquet(log_dir)
    latest = log.groupBy(key).agg(F.max(F.struct("batch_id", "frequency")).alias("l"))
    return latest.select(key, F.col("l.frequency").alias("frequency"))
