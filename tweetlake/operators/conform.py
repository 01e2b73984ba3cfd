"""Conforming raw landing records to the wide table's names and types.

A record keeps its place in the dump (``file_path``, ``line_no``) when the
source provides it.  Conversion is by position and never drops a record:
values that do not convert become null, and ``accepted`` says whether every
required column survived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlake.functions.convert import converted_columns, reject_reason
from tweetlake.schemas import RAW_NAMES, WIDE_NAMES

LOCATION_COLUMNS = ["file_path", "line_no"]


def _location(df: DataFrame) -> list[str]:
    return [c for c in LOCATION_COLUMNS if c in df.columns]


def with_conversion(records: DataFrame) -> DataFrame:
    """Raw fields, their converted columns and ``reason`` (null when accepted)."""
    raw = [F.col(f"`{c}`").alias(f"raw__{c}") for c in RAW_NAMES]
    staged = records.select(*_location(records), *[F.col(f"`{c}`") for c in RAW_NAMES])
    converted = staged.select(*_location(records), *raw, *converted_columns())
    raw_names = [f"raw__{c}" for c in RAW_NAMES]
    return converted.withColumn("reason", reject_reason(raw_names))


def conform_raw_columns(records: DataFrame) -> DataFrame:
    """Location, the 18 converted wide-table columns and ``accepted``, for every record."""
    conv = with_conversion(records)
    return conv.select(*_location(records), *WIDE_NAMES, F.col("reason").isNull().alias("accepted"))


def accepted_records(records: DataFrame) -> DataFrame:
    """Converted rows of the accepted records, location columns kept."""
    conv = with_conversion(records)
    return conv.where(F.col("reason").isNull()).select(*_location(records), *WIDE_NAMES)


def rejected_records(records: DataFrame) -> DataFrame:
    """Location and ``reason`` of every record the loader must quarantine."""
    conv = with_conversion(records)
    return conv.where(F.col("reason").isNotNull()).select(*_location(records), "reason")
