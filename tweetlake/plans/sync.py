"""Bringing the wide table back in line with a landing folder whose dumps were corrected, added or withdrawn.

What is stored is compared with what the dumps hold now, not with notes about
earlier loads.  So a run that was interrupted is completed by the next one,
whatever it had already written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlake.operators import conform
from tweetlake.plans import loads, warehouse
from tweetlake.plans.changes import materialise
from tweetlake.plans.layout import Warehouse
from tweetlake.schemas import RAW_NAMES, WIDE_NAMES
from tweetlake.session import path_exists
from tweetlake.sources import csv as csv_source
from tweetlake.sources import landing
from tweetlake.sources.replaced import read_replaced, replace_table

_REJECT_FIELDS = ["reason", *[f"raw__{c}" for c in RAW_NAMES]]
_REJECTS = ", ".join(f"`{c}` string" for c in [*_REJECT_FIELDS, "source_file"])


def _fingerprint(columns: list[str]) -> Column:
    """A hash of a row that tells a null from a missing neighbour; sums of it compare rows in any order."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")


def _landing_records(spark: SparkSession, landing_dir: str, files: DataFrame) -> DataFrame:
    """Every record now in the landing folder: ``file_path, accepted, day, print``."""
    paths = [f"{landing_dir.rstrip('/')}/{r.file_path}" for r in files.collect()]
    if not paths:
        return spark.createDataFrame([], "file_path string, accepted boolean, day date, print decimal(20,0)")
    records = conform.with_conversion(csv_source.read_positional(spark, paths, landing_dir))
    accepted = F.col("reason").isNull()
    return records.select("file_path", accepted.alias("accepted"), F.when(accepted, F.to_date("created_at")).alias("day"),
                          F.when(accepted, _fingerprint(WIDE_NAMES)).otherwise(_fingerprint(_REJECT_FIELDS)).alias("print"))


def _stored_records(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Every stored record that came from a dump, in the same columns."""
    source, found = F.col("source_file").alias("file_path"), []
    if path_exists(spark, wh.wide):
        rows = warehouse.read_wide_table(spark, wh.wide, with_source=True)
        found.append(rows.select(source, F.lit(True).alias("accepted"), F.to_date("created_at").alias("day"), _fingerprint(WIDE_NAMES).alias("print")))
    if path_exists(spark, wh.rejects):
        rows = spark.read.schema(_REJECTS).parquet(wh.rejects)
        found.append(rows.select(source, F.lit(False).alias("accepted"), F.lit(None).cast("date").alias("day"), _fingerprint(_REJECT_FIELDS).alias("print")))
    stored = spark.createDataFrame([], "file_path string, accepted boolean, day date, print decimal(20,0)")
    for rows in found:
        stored = stored.unionByName(rows)
    return stored.where("file_path IS NOT NULL")


def sync_dumps(spark: SparkSession, landing_dir: str, wh: Warehouse) -> DataFrame:
    """Make the wide table hold exactly the accepted records of the dumps now in the landing folder.

    Returns ``file_path, status, rows_before, rows_after`` for every file that
    is there or was loaded: ``new`` when the ledger lacks it, ``withdrawn``
    when it is gone, ``changed`` when its records differ from those stored,
    else ``unchanged``.  Only files that differ are loaded again.  Rejects and
    ledger follow; rows that came from no dump stay.
    """
    listed = landing.list_files(spark, landing_dir).select(F.col("file").alias("file_path")).distinct()
    ledger = landing.read_ledger(spark, wh.ledger)
    now = _landing_records(spark, landing_dir, listed)
    both = now.withColumn("here", F.lit(1)).unionByName(_stored_records(spark, wh).withColumn("here", F.lit(0)))
    parts = materialise(both.groupBy("file_path", "accepted", "day").agg(
        F.sum("here").alias("n_now"), F.sum(1 - F.col("here")).alias("n_stored"),
        F.sum(F.when(F.col("here") == 1, F.col("print")).otherwise(-F.col("print"))).alias("balance"),
    ).withColumn("differs", (F.col("balance") != 0) | (F.col("n_now") != F.col("n_stored"))), "dump-parts")

    kept = lambda c: F.sum(F.when(F.col("accepted"), F.col(c)).otherwise(0)).alias(c)
    counts = parts.groupBy("file_path").agg(kept("n_now"), kept("n_stored"), F.max("differs").alias("differs"))
    known = ledger.where("file_name IS NOT NULL").groupBy(F.col("file_name").alias("file_path")).agg(
        F.max("loaded_at").alias("loaded_at"), F.lit(True).alias("known"))
    files = listed.withColumn("present", F.lit(True)).join(known, "file_path", "full").join(counts, "file_path", "full")
    status = (F.when(F.col("present").isNull(), "withdrawn").when(F.col("known").isNull(), "new")
              .when(F.col("differs"), "changed").otherwise("unchanged"))
    none = F.lit(0).cast("long")
    files = materialise(files.select("file_path", status.alias("status"), F.coalesce("n_stored", none).alias("rows_before"),
                                     F.coalesce("n_now", none).alias("rows_after"), "differs", "loaded_at"), "dump-states")

    touched = files.where("status != 'unchanged'").select("file_path")
    if touched.limit(1).count():
        if path_exists(spark, wh.load_reports):
            # The daily load counts a dump again when no report of it is kept.
            replace_table(read_replaced(spark, wh.load_reports, loads.LOAD_REPORT).join(touched, "file_path", "left_anti"), wh.load_reports)
        again = sorted(r.file_path for r in files.where("status != 'withdrawn' AND differs").select("file_path").collect())
        if again:
            loads.load_files(spark, landing_dir, again, wh)
        emptied = parts.where("n_now = 0").select("accepted", "day", "file_path").collect()
        warehouse.clear_partitions(spark, wh.wide, [(r.day, r.file_path) for r in emptied if r.accepted])
        warehouse.clear_partitions(spark, wh.rejects, [(r.file_path,) for r in emptied if not r.accepted], _REJECTS, ["source_file"])
    current = files.where("status != 'withdrawn'")
    if touched.limit(1).count() or ledger.count() != current.count():
        loaded_at = F.when(F.col("status") == "unchanged", F.col("loaded_at")).otherwise(F.current_timestamp())
        replace_table(current.select(F.col("file_path").alias("file_name"), loaded_at.alias("loaded_at")), wh.ledger)
    return files.select("file_path", "status", "rows_before", "rows_after")
