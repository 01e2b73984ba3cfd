"""Loading landing dumps into the warehouse.

A warehouse is a folder of tables:

* ``tweets_wide``: the wide table (see ``tweetlake.plans.warehouse``);
* ``rejects``: quarantined records with their reason, partitioned by source file;
* ``ledger``: the files already loaded;
* ``tweets``: the tweets table, with the tweets of a normalised load partitioned by source file;
* ``users``, ``languages``: profile snapshots and languages seen (see ``tweetlake.sources.replaced``);
* ``load_reports``: what the daily load did with each file.

Every load appends to the ledger last, after its data, so a crash in between
is repaired by rerunning with the files still pending.  The incremental and
normalised loads write with dynamic partition overwrite keyed by source file,
so a rerun rewrites a file's partitions instead of duplicating them; the daily
refresh anti-joins against what is stored, so a rerun finds its tweets, users
and languages already there.  A rerun with nothing pending writes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tweetlake.operators import conform, normalize
from tweetlake.plans import warehouse
from tweetlake.plans.changes import materialise, upsert_users_table
from tweetlake.plans.layout import Warehouse
from tweetlake.schemas import PROFILE_NAMES, RAW_NAMES, TWEET_NAMES, TWEETS, USER_NAMES, USERS, WIDE_SCHEMA
from tweetlake.session import path_exists
from tweetlake.sources import csv as csv_source
from tweetlake.sources import landing
from tweetlake.sources.replaced import append_rows, read_replaced, replace_table

LANGUAGES = "language string, first_seen timestamp"
LOAD_REPORT = "file_path string, status string, n_records long, n_accepted long, n_rejected long, n_new_tweets long"


def pending_paths(spark: SparkSession, landing_dir: str, ledger: DataFrame) -> list[str]:
    """Relative paths of landing files not in the ledger, in ascending order (names only)."""
    pending = landing.pending_files(landing.list_files(spark, landing_dir), ledger)
    return sorted(r["file"] for r in pending.collect())


def _absolute(landing_dir: str, files: list[str]) -> list[str]:
    return [f"{landing_dir.rstrip('/')}/{f}" for f in files]


def write_rejects(rejected: DataFrame, path: str) -> None:
    """Replace the reject partitions of the files in ``rejected`` (``file_path``, ``reason``, ...)."""
    (rejected.withColumnRenamed("file_path", "source_file").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(path))


def incremental_load(spark: SparkSession, landing_dir: str, wh: Warehouse) -> DataFrame:
    """Load every landing file the ledger lacks into the wide table; returns the rows loaded.

    The files are recorded in the ledger last.
    """
    files = pending_paths(spark, landing_dir, landing.read_ledger(spark, wh.ledger))
    if not files:
        return warehouse_rows(spark, wh, [])
    load_files(spark, landing_dir, files, wh)
    landing.record_loaded_files(spark.createDataFrame([(f,) for f in files], "file string"),
                                wh.ledger)
    return warehouse_rows(spark, wh, files)


def load_files(spark: SparkSession, landing_dir: str, files: list[str], wh: Warehouse) -> None:
    """Write the records of ``files`` to the wide table and to ``rejects``, replacing the partitions they fall in.

    One CSV scan covers all files.  The converted records are kept (memory,
    spilling to disk) for the two writes.  A lost executor's share is
    recomputed from the dump files.
    """
    raw = csv_source.read_positional(spark, _absolute(landing_dir, files), landing_dir)
    converted = conform.with_conversion(raw)
    # Accepted records need no raw fields, so the kept rows hold every value once.
    rejected_field = lambda c: F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) if c.startswith("raw__") else F.col(c)
    converted = converted.select(*map(rejected_field, converted.columns)).persist(StorageLevel.MEMORY_AND_DISK)
    accepted = converted.where(F.col("reason").isNull()).select(
        F.col("file_path").alias("source_file"), *[c for c in converted.columns
                                                   if not c.startswith("raw__")
                                                   and c not in ("file_path", "reason")]
    )
    warehouse.overwrite_wide_partitions(accepted, wh.wide)
    rejected = converted.where(F.col("reason").isNotNull()).select(
        "file_path", "reason", *[c for c in converted.columns if c.startswith("raw__")]
    )
    write_rejects(rejected, wh.rejects)
    converted.unpersist()


def warehouse_rows(spark: SparkSession, wh: Warehouse, files: list[str]) -> DataFrame:
    """Wide-table rows of the given source files, with ``source_file`` first."""
    if not files:
        return spark.createDataFrame([], StructType(
            [StructField("source_file", StringType())] + WIDE_SCHEMA.fields))
    table = warehouse.read_wide_table(spark, wh.wide, with_source=True)
    return table.where(F.col("source_file").isin(files))


def daily_load(spark: SparkSession, landing_dir: str, wh: Warehouse) -> DataFrame:
    """Load every pending dump into the wide table and report on every dump in the landing folder.

    Returns ``file_path, status, n_records, n_accepted, n_rejected,
    n_new_tweets``: ``loaded`` files with the records appended and
    quarantined and the distinct tweets that no other row of the table had
    before; ``skipped`` files with their number of records alone.  Counts of
    loaded files are kept, so a later run opens no dump again.
    """
    pending = pending_paths(spark, landing_dir, landing.read_ledger(spark, wh.ledger))
    incremental_load(spark, landing_dir, wh)
    source = F.col("source_file")
    if pending:
        table = warehouse.read_wide_table(spark, wh.wide, with_source=True).select("source_file", "tweet_id")
        loaded = table.where(source.isin(pending))
        accepted = loaded.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_accepted"))
        tweets = loaded.distinct()
        before = normalize.stored_among(table.where(source.isNull() | ~source.isin(pending)), tweets)
        fresh = tweets.join(before, "tweet_id", "left_anti").groupBy("source_file").agg(F.count("tweet_id").alias("n_new_tweets"))
        rejects = spark.read.schema("source_file string").parquet(wh.rejects).where(source.isin(pending))
        rejected = rejects.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rejected"))
        files = spark.createDataFrame([(f,) for f in pending], "source_file string")
        for counted in (accepted, rejected, fresh):
            files = files.join(counted, "source_file", "left")
        report = files.na.fill(0).select(source.alias("file_path"), F.lit("loaded").alias("status"),
                                         (F.col("n_accepted") + F.col("n_rejected")).alias("n_records"),
                                         "n_accepted", "n_rejected", "n_new_tweets")
        report = materialise(report, "load-report")
        append_rows(report, wh.load_reports)
    else:
        report = spark.createDataFrame([], LOAD_REPORT)
    listed = landing.list_files(spark, landing_dir).select(F.col("file").alias("file_path")).distinct()
    skipped = listed.join(report, "file_path", "left_anti")
    kept = read_replaced(spark, wh.load_reports, LOAD_REPORT).groupBy("file_path").agg(F.max("n_records").alias("n_records"))
    unknown = sorted(r.file_path for r in skipped.join(kept, "file_path", "left_anti").collect())
    if unknown:
        records = csv_source.read_positional(spark, _absolute(landing_dir, unknown), landing_dir)
        kept = kept.unionByName(records.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_records")))
    none = F.lit(0).cast("long")
    return report.unionByName(skipped.join(kept, "file_path", "left").select(
        "file_path", F.lit("skipped").alias("status"), F.coalesce("n_records", none).alias("n_records"),
        none.alias("n_accepted"), none.alias("n_rejected"), none.alias("n_new_tweets")))


def pending_records(spark: SparkSession, landing_dir: str, wh: Warehouse) -> DataFrame:
    """Raw records of the pending dumps with ``file_path`` and ``line_no``, which orders a file's records."""
    files = pending_paths(spark, landing_dir, landing.read_ledger(spark, wh.ledger))
    if not files:
        return spark.createDataFrame([], "file_path string, line_no long, " + ", ".join(f"`{c}` string" for c in RAW_NAMES))
    # A dump is read by one task from its first line to its last.
    return csv_source.read_positional(spark, _absolute(landing_dir, files), landing_dir).withColumn(
        "line_no", F.monotonically_increasing_id())


def read_tweets(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The tweets table, whichever load wrote its files."""
    if not path_exists(spark, wh.tweets):
        return spark.createDataFrame([], TWEETS)
    return spark.read.schema(TWEETS).option("recursiveFileLookup", "true").parquet(wh.tweets)


def first_file_profiles(accepted: DataFrame, users: DataFrame) -> DataFrame:
    """New-user profiles as a file-by-file load would write them, computed in one pass.

    Processing files in ascending path order, an unknown id is new in the
    first file where it appears, and its profiles are the distinct profiles
    of that file.  So: take each unknown id's smallest file path and keep the
    distinct profiles of its records in that file, tagged with the file and
    the time they were last seen there.
    """
    rows = accepted.where(F.col("user_id").isNotNull())
    unknown = rows.join(normalize.known_ids(users), "user_id", "left_anti")
    profiles = unknown.groupBy("file_path", *PROFILE_NAMES).agg(F.max("extracted_at").alias("observed_at"))
    first = profiles.groupBy("user_id").agg(F.min("file_path").alias("file_path"))
    return profiles.join(first, ["user_id", "file_path"]).select("file_path", *USER_NAMES)


def normalized_load(spark: SparkSession, records: DataFrame, wh: Warehouse,
                    users: DataFrame | None = None) -> DataFrame:
    """Split the pending records into the tweets table and new user profiles; returns the profiles.

    ``records`` are raw landing records with ``file_path`` and ``line_no``.
    Known are the ids in the users table and in ``users``, if given.  Tweets
    (every accepted record's 11 tweet columns, repeats kept) are written with
    dynamic overwrite keyed by file, as are the ids that each file adds; the
    new profiles join the users table, then the files go to the ledger.
    """
    ledger = landing.read_ledger(spark, wh.ledger)
    done = ledger.select(F.col("file_name").alias("file_path")).distinct()
    pending = records.join(done, "file_path", "left_anti")
    accepted = materialise(conform.accepted_records(pending), "accepted")
    (accepted.select(F.col("file_path").alias("source_file"), *TWEET_NAMES).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(wh.tweets))
    stored = read_replaced(spark, wh.users, USERS)
    if path_exists(spark, wh.known_ids):
        added = spark.read.schema("user_id bigint, source_file string").parquet(wh.known_ids)
        # Ids of a file that is still pending come from an interrupted load, which this one repeats.
        repeated = added.join(done, F.col("source_file") == F.col("file_path"), "left_anti").select("user_id").distinct()
        stored = stored.join(repeated, "user_id", "left_anti")
    known = stored.select("user_id")
    if users is not None:
        known = known.unionByName(users.select("user_id"))
    profiles = materialise(first_file_profiles(accepted, known), "new-profiles")
    (profiles.select(F.col("file_path").alias("source_file"), "user_id").distinct().write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file")
     .parquet(wh.known_ids))
    if profiles.limit(1).count():
        replace_table(stored.select(*USER_NAMES).unionByName(profiles.select(*USER_NAMES)), wh.users)
    landing.record_loaded_files(pending.select(F.col("file_path").alias("file")).distinct(),
                                wh.ledger)
    return profiles.select(*PROFILE_NAMES)


def warehouse_refresh(spark: SparkSession, records: DataFrame, wh: Warehouse) -> DataFrame:
    """Daily refresh from pending records: unseen tweets, user upserts, new languages, ledger.

    Returns the tweets written.  The ledger is written last; a rerun then
    finds nothing pending and changes nothing.
    """
    ledger = landing.read_ledger(spark, wh.ledger)
    done = ledger.select(F.col("file_name").alias("file_path")).distinct()
    pending = records.join(done, "file_path", "left_anti")
    accepted = materialise(conform.accepted_records(pending), "accepted")
    fresh = materialise(normalize.new_tweets(accepted, read_tweets(spark, wh)), "new-tweets")
    fresh.select(*TWEET_NAMES).write.mode("append").parquet(wh.tweets)
    upsert_users_table(spark, wh.users, accepted)
    catalog = read_replaced(spark, wh.languages, LANGUAGES)
    replace_table(normalize.update_language_catalog(catalog, accepted), wh.languages)
    landing.record_loaded_files(pending.select(F.col("file_path").alias("file")).distinct(),
                                wh.ledger)
    return fresh


def refresh(spark: SparkSession, landing_dir: str, wh: Warehouse) -> DataFrame:
    """``warehouse_refresh`` from the pending dumps of a landing folder."""
    return warehouse_refresh(spark, pending_records(spark, landing_dir, wh), wh)


def normalize_archive(spark: SparkSession, tweets: DataFrame, users: DataFrame, wh: Warehouse) -> DataFrame:
    """Convert the wide table into users history, latest tweets, hashtags and languages; returns the history.

    See ``normalize.profile_history`` for the versions of a profile.  Each
    table is replaced at once.
    """
    replace_table(normalize.profile_history(tweets, users), wh.history)
    replace_table(normalize.compact_tweets(tweets).select(*TWEET_NAMES), wh.latest_tweets)
    replace_table(normalize.hashtag_table(tweets), wh.hashtags)
    replace_table(normalize.language_catalog(tweets), wh.languages)
    return read_replaced(spark, wh.history)
