"""Ingesting landing dumps as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tweetlake.operators import conform
from tweetlake.plans import warehouse
from tweetlake.plans.loads import Warehouse, write_rejects
from tweetlake.schemas import RAW_NAMES, RAW_SCHEMA
from tweetlake.sources.csv import CSV_READ_OPTIONS
from tweetlake.sources.landing import relative_to
from tweetlake.streaming import NO_FILE_TOO_OLD


def landing_stream(spark: SparkSession, landing_dir: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Raw records of CSV dumps as they appear under ``landing_dir`` (subfolders included).

    Each dump is read whole by one task (multi-line CSV cannot be split); by
    default a micro-batch takes every dump that has arrived, so dumps are
    read in parallel.  ``files_per_batch`` caps a batch's size.
    """
    reader = spark.readStream.options(**CSV_READ_OPTIONS, maxFileAge=NO_FILE_TOO_OLD).schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.csv(landing_dir)
    rel = relative_to(spark, landing_dir, F.col("_metadata.file_path")).alias("file_path")
    return stream.select(rel, *[F.col(f"`{c}`") for c in RAW_NAMES])


def ingest_batch(batch: DataFrame, wh: Warehouse) -> None:
    """Conform one micro-batch and write it; rewriting the batch's file partitions makes replays harmless."""
    converted = conform.with_conversion(batch).persist()
    try:
        accepted = converted.where(F.col("reason").isNull()).select(
            F.col("file_path").alias("source_file"),
            *[c for c in converted.columns
              if not c.startswith("raw__") and c not in ("file_path", "reason")],
        )
        warehouse.overwrite_wide_partitions(accepted, wh.wide)
        rejected = converted.where(F.col("reason").isNotNull()).select(
            "file_path", "reason", *[c for c in converted.columns if c.startswith("raw__")]
        )
        write_rejects(rejected, wh.rejects)
    finally:
        converted.unpersist()


def stream_ingest(spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint: str,
                  available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Start ingesting ``landing_dir`` into the warehouse; the checkpoint remembers files done.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps watching the folder.
    """
    records = landing_stream(spark, landing_dir, files_per_batch)
    writer = (records.writeStream.foreachBatch(lambda df, _bid: ingest_batch(df, wh))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
