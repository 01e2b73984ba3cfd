"""Stored tables: scans, appends and intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def scan_table(spark: SparkSession, path: str, columns: list[str] | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read chosen columns of a stored table; only those columns are read from storage."""
    df = spark.read.format(fmt).load(path)
    return df.select(*columns) if columns else df


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 fmt: str = "parquet") -> None:
    """Append ``df`` to the table at ``path`` without deduplication."""
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def stage_table(df: DataFrame, name: str, mode: str = "view") -> DataFrame:
    """Make ``df`` available to SQL steps under ``name`` and return the staged frame.

    ``view`` registers a temporary view (nothing is written); ``overwrite`` and
    ``append`` save a catalog table, which also cuts the lineage of later steps.
    """
    if mode == "view":
        df.createOrReplaceTempView(name)
        return df
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown staging mode: {mode}")
    df.write.mode(mode).saveAsTable(name)
    return df.sparkSession.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an intermediate view or table if it exists."""
    spark.catalog.dropTempView(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
