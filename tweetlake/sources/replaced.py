"""Tables that are replaced as a whole and can be read at any time.

Such a table is a folder with two slots.  A replacement goes to the slot that
is not in use and counts once Spark has marked it complete, so a reader, or a
writer that was interrupted, always finds a complete table.  New rows may be
computed from the old ones without a copy in between.  A folder with plain
Parquet files counts as a table until its first replacement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tweetlake.session import path_exists

_SLOTS = ("a", "b")


def _completed(spark: SparkSession, path: str) -> list[str]:
    """Complete slots, the latest first."""
    jvm, found = spark.sparkContext._jvm, []
    for slot in _SLOTS:
        mark = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{slot}/_SUCCESS")
        files = mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(mark):
            found.append((files.getFileStatus(mark).getModificationTime(), slot))
    return [slot for _, slot in sorted(found, reverse=True)]


def read_replaced(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The table's current rows; with a ``schema``, a table that does not exist yet is empty."""
    if schema and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    current = "".join(f"/{slot}" for slot in _completed(spark, path)[:1])
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path.rstrip("/") + current)


def replace_table(new_rows: DataFrame, path: str) -> None:
    """Make ``new_rows`` the table's content; they may be computed from the current one."""
    used = _completed(new_rows.sparkSession, path)[:1]
    free = next(slot for slot in _SLOTS if slot not in used)
    new_rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{free}")


def append_rows(rows: DataFrame, path: str) -> None:
    """Add ``rows`` to the table's current content."""
    current = "".join(f"/{slot}" for slot in _completed(rows.sparkSession, path)[:1])
    rows.write.mode("append").parquet(path.rstrip("/") + current)
