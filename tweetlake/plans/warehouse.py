"""The stored wide table: a Parquet folder partitioned by UTC creation date and source file.

``source_file`` is the landing path a row was loaded from (null for rows of
other origin); rows without a creation time (tweets added by hand) live in
the null-date partition.  Reloading a file after a crash overwrites exactly
that file's partitions.  Appends add files; changes rewrite only the
partitions that hold an affected tweet id:

1. find the affected dates with a semi-join that reads ``tweet_id`` and the
   partition column only;
2. overwrite exactly those partitions with their changed rows (dynamic
   partition overwrite, which replaces files only after all rows are written,
   so it may read the partitions that it replaces);
3. clear partitions left with no rows by a static ``INSERT OVERWRITE`` of
   no rows through a temporary external table.

Readers that list the table during step 2 or 3 may see a mix of old and new
partitions; a single writer is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tweetlake.functions.intervals import in_interval, parse_bound
from tweetlake.schemas import WIDE_NAMES, WIDE_SCHEMA
from tweetlake.session import BROADCAST_MAX_ROWS, discard_scratch, scratch_folder

DATE_COLUMN = "created_date"
SOURCE_COLUMN = "source_file"
PARTITION_COLUMNS = [DATE_COLUMN, SOURCE_COLUMN]
# Declared, so that a table without any rows or files reads as empty.
STORED_SCHEMA = StructType([*WIDE_SCHEMA.fields, StructField(DATE_COLUMN, DateType()),
                            StructField(SOURCE_COLUMN, StringType())])


def with_partition(df: DataFrame) -> DataFrame:
    """The 18 columns plus the partition columns: UTC date of ``created_at`` and source file."""
    source = F.col(SOURCE_COLUMN) if SOURCE_COLUMN in df.columns else F.lit(None).cast("string")
    return df.select(*WIDE_NAMES, F.to_date("created_at").alias(DATE_COLUMN),
                     source.cast("string").alias(SOURCE_COLUMN))


def clustered(df: DataFrame) -> DataFrame:
    """Rows grouped by partition before a partitioned write, so each partition gets few files.

    The ``rebalance`` hint lets adaptive execution cluster rows by the
    partition columns while still splitting a partition that holds a large
    share of the rows over several tasks (and merging tiny ones).
    """
    return df.hint("rebalance", *PARTITION_COLUMNS)


def create_wide_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new wide table at ``path``; fails if the folder already holds one."""
    (clustered(with_partition(df)).write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS)
     .parquet(path))


def read_wide_table(spark: SparkSession, path: str, with_source: bool = False,
                    created: tuple | None = None) -> DataFrame:
    """The 18 wide-table columns of the table at ``path`` (and ``source_file`` if asked).

    ``created`` is a closed interval ``(start, end)`` of creation times; only
    the partitions of its days are then opened.
    """
    source = [F.col(SOURCE_COLUMN).cast("string").alias(SOURCE_COLUMN)] if with_source else []
    table = spark.read.schema(STORED_SCHEMA).parquet(path)
    if created is not None:
        first, last = (parse_bound(bound).astimezone(dt.timezone.utc).date() for bound in created)
        table = table.where(F.col(DATE_COLUMN).between(F.lit(first), F.lit(last))
                            & in_interval(F.col("created_at"), *created))
    return table.select(*source, *WIDE_NAMES)


def append_wide_rows(df: DataFrame, path: str) -> None:
    """Append rows to the wide table, each into its partition."""
    clustered(with_partition(df)).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(path)


def overwrite_wide_partitions(df: DataFrame, path: str, aligned: bool = False) -> None:
    """Write rows so that every partition they fall in is replaced (dynamic partition overwrite).

    ``aligned`` says the rows already come one partition per task (read from
    a partitioned folder), so they need no rebalancing first.  They may come
    from the partitions that are replaced.
    """
    rows = with_partition(df)
    rows = rows if aligned else clustered(rows)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


# Up to this many target ids are pushed into the Parquet scan as an IN filter.
ID_LIST_MAX = 10_000


def affected_partitions(spark: SparkSession, path: str, ids: DataFrame) -> tuple[list[tuple], bool]:
    """``(created_date, source_file)`` values holding at least one of ``ids``, nulls included; and whether the ids are few enough to broadcast.

    A change batch usually names few ids: when a count proves there are at
    most ``ID_LIST_MAX``, they become an IN filter that Parquet row-group
    statistics can skip on; otherwise the id column is semi-joined.  Up to
    ``BROADCAST_MAX_ROWS`` ids go to the table, which is then not shuffled.
    """
    table = spark.read.schema(STORED_SCHEMA).parquet(path).select(
        "tweet_id", F.col(DATE_COLUMN).cast("date").alias(DATE_COLUMN),
        F.col(SOURCE_COLUMN).cast("string").alias(SOURCE_COLUMN))
    targets = ids.select("tweet_id").where(F.col("tweet_id").isNotNull()).distinct()
    n = targets.count()
    few = n <= BROADCAST_MAX_ROWS
    if n <= ID_LIST_MAX:
        values = [r["tweet_id"] for r in targets.collect()]
        hit = table.where(F.col("tweet_id").isin(values))
    else:
        hit = table.join(F.broadcast(targets) if few else targets, "tweet_id", "left_semi")
    return [tuple(r) for r in hit.select(*PARTITION_COLUMNS).distinct().collect()], few


def _in_partitions(parts: list[tuple]):
    """One flat ``IN`` over the partition columns alone, so Spark prunes by it however many partitions there are."""
    date, source = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in PARTITION_COLUMNS)
    return F.concat(date, F.lit("/"), source).isin([f"{d or ''}/{s or ''}" for d, s in parts])


def rewrite_partitions(spark: SparkSession, path: str, ids: DataFrame,
                       change: Callable[[DataFrame], DataFrame]) -> int:
    """Rewrite the partitions holding ``ids`` with ``change`` applied; returns partitions touched.

    ``change`` maps the rows of the affected partitions (18 columns) to their
    new rows, in the same partitions.  It should join what ``bounded_broadcast``
    gives.  Partitions left empty are cleared.
    """
    parts, few = affected_partitions(spark, path, ids)
    if not parts:
        return 0
    table = spark.read.schema(STORED_SCHEMA).parquet(path)
    before = partition_files(table)
    part = table.where(_in_partitions(parts))
    changed = change(part.select(*WIDE_NAMES, F.col(SOURCE_COLUMN).cast("string").alias(SOURCE_COLUMN)))
    # Rows are read one partition per task; when the change set is small enough to be
    # broadcast (the usual case for a batch of requests) they keep that alignment, so
    # each partition is written by its own tasks.  A large one shuffles the rows, which
    # are then gathered by partition, or every task would write a file to each.
    overwrite_wide_partitions(changed, path, aligned=few)
    after = partition_files(spark.read.schema(STORED_SCHEMA).parquet(path))
    # A partition without new rows was not replaced and still has its old files.
    clear_partitions(spark, path, [p for p in parts if before[p] & after.get(p, set())])
    return len(parts)


def partition_files(table: DataFrame) -> dict[tuple, set[str]]:
    """The files of every partition ``(created_date, source_file)`` that has any, from the file listing alone."""
    found: dict[tuple, set[str]] = {}
    for f in table.inputFiles():
        values = {}
        # File names are URIs; partition values inside them are escaped once more by Spark.
        for part in unquote(urlparse(f).path).split("/"):
            name, sep, value = part.partition("=")
            if sep and name in PARTITION_COLUMNS:
                value = unquote(value)
                values[name] = None if value == "__HIVE_DEFAULT_PARTITION__" else value
        date = values.get(DATE_COLUMN)
        found.setdefault((dt.date.fromisoformat(date) if date else None, values.get(SOURCE_COLUMN)), set()).add(f)
    return found


def _sql_value(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, dt.date):
        return f"DATE'{v.isoformat()}'"
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def clear_partitions(spark: SparkSession, path: str, parts: list[tuple], schema: StructType | str = STORED_SCHEMA,
                     by: list[str] = PARTITION_COLUMNS) -> None:
    """Remove every row of the given partitions, through Spark's static partition overwrite.

    ``parts`` holds values of the partition columns ``by``, which end the ``schema``.
    """
    if not parts:
        return
    empty = spark.createDataFrame([], schema)
    name = f"tweetlake_clear_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in empty.schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({', '.join(by)}) LOCATION '{path}'")
    try:
        view = f"{name}_rows"
        empty.drop(*by).createOrReplaceTempView(view)
        for values in parts:
            part = ", ".join(f"{c} = {_sql_value(v)}" for c, v in zip(by, values))
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({part}) SELECT * FROM {view}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_wide_table(spark: SparkSession, path: str, new_rows: DataFrame) -> None:
    """Replace the whole table with ``new_rows``, staged first since they are read from it."""
    staging = scratch_folder(spark, "replace")
    clustered(with_partition(new_rows)).write.partitionBy(*PARTITION_COLUMNS).parquet(staging)
    staged = spark.read.parquet(staging)
    (with_partition(staged).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))
    discard_scratch(spark, staging)
