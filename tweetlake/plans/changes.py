"""Applying change batches to the stored tables.

Results that decide what to write (statuses, new rows) are written to the
shared folder before the table changes, so a later read of the changed table
cannot alter them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlake.operators import changes as ops
from tweetlake.operators import normalize
from tweetlake.plans import warehouse
from tweetlake.plans.layout import Warehouse
from tweetlake.schemas import USER_NAMES, USERS
from tweetlake.session import bounded_broadcast, path_exists, scratch_folder
from tweetlake.sources.replaced import read_replaced, replace_table


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared folder and read it back."""
    spark = df.sparkSession
    folder = scratch_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def write_rejected_requests(requests: DataFrame, path: str) -> DataFrame:
    """Append invalid requests with their reason to the rejected-requests output at ``path``."""
    rejected = ops.rejected_requests(requests)
    rejected.write.mode("append").parquet(path)
    return rejected


def add_to_table(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    """Append the rows of valid, new add requests to the wide table; returns the rows added."""
    stored = warehouse.read_wide_table(spark, path)
    added = materialise(ops.add_tweets(requests, stored), "adds")
    warehouse.append_wide_rows(added, path)
    return added


def delete_from_table(spark: SparkSession, path: str, requests: DataFrame) -> int:
    """Remove every row of the ids named by delete requests; returns partitions rewritten."""
    ids = bounded_broadcast(materialise(ops.delete_ids(requests), "delete-ids"))
    return warehouse.rewrite_partitions(spark, path, ids, lambda part: ops.remove_ids(part, ids))


def update_table(spark: SparkSession, path: str, requests: DataFrame) -> int:
    """Apply the latest update per tweet id to the stored rows; returns partitions rewritten."""
    latest = bounded_broadcast(materialise(ops.latest_updates(requests.where(F.col("op") == "update")), "updates"))
    return warehouse.rewrite_partitions(
        spark, path, latest, lambda part: ops.apply_updates(part, latest)
    )


def compact_table(spark: SparkSession, path: str) -> None:
    """Replace the wide table with one row per tweet id, its latest extraction."""
    stored = warehouse.read_wide_table(spark, path, with_source=True)
    warehouse.replace_wide_table(spark, path, normalize.compact_tweets(stored))


def apply_requests(spark: SparkSession, path: str, requests: DataFrame, admins: DataFrame,
                   batch_tag: str | None = None, outcomes_path: str | None = None,
                   known_ids: DataFrame | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """Validate, authorise and apply a request batch to the wide table; returns the statuses.

    Adds are written first, then the partitions holding update or delete
    targets are rewritten once with all updates applied in order and the
    deleted ids removed.  Replaying a batch changes nothing more: its adds are
    then duplicates, and updates and deletes are idempotent.

    For exactly-once replays (a stream's micro-batch), give ``outcomes_path``
    and ``batch_tag``: the outcomes are written there before any change and
    reused if the batch runs again, and the added rows go to the partition
    ``source_file = batch_tag``, which a replay overwrites instead of appending.

    Batches that follow each other end like one batch of all their requests if
    they share ``known_ids`` (``tweet_id``, the ids stored before the first),
    which decide what is a duplicate, and get the outcomes of the ``earlier``
    batches, whose updates and deletes also apply to rows added later.
    """
    if outcomes_path and path_exists(spark, f"{outcomes_path}/_SUCCESS"):
        outcomes = spark.read.parquet(outcomes_path)
    else:
        stored = warehouse.read_wide_table(spark, path) if known_ids is None else known_ids
        computed = ops.request_outcomes(requests, admins, stored)
        if outcomes_path:
            computed.write.mode("overwrite").parquet(outcomes_path)
            outcomes = spark.read.parquet(outcomes_path)
        else:
            outcomes = materialise(computed, "outcomes")
    applied = outcomes.where(F.col("status") == "applied")
    adds = ops.add_rows(applied.where(F.col("op") == "add").select("request_id", "username", "text"))
    if earlier is not None:
        before = earlier.where(F.col("status") == "applied")
        before = before.join(ops.stored_among(before, adds), "tweet_id", "left_semi")
        adds = ops.remove_ids(ops.apply_updates(adds, _updates(before)), _deletes(before))
    if batch_tag is None:
        warehouse.append_wide_rows(adds, path)
    else:
        warehouse.overwrite_wide_partitions(
            adds.withColumn(warehouse.SOURCE_COLUMN, F.lit(batch_tag)), path)
    updates, deletes = _updates(applied), _deletes(applied)
    targets = updates.select("tweet_id").unionByName(deletes)
    updates, deletes = bounded_broadcast(updates), bounded_broadcast(deletes)
    warehouse.rewrite_partitions(
        spark, path, targets,
        lambda part: ops.remove_ids(ops.apply_updates(part, updates), deletes),
    )
    return outcomes.select("request_id", "status", "tweet_id")


def _updates(applied: DataFrame) -> DataFrame:
    updates = applied.where(F.col("op") == "update")
    return ops.merged_updates(updates.select(F.col("tweet_id").cast("string").alias("tweet_id"), "seq", *ops.UPDATABLE))


def _deletes(applied: DataFrame) -> DataFrame:
    return applied.where(F.col("op") == "delete").select("tweet_id").distinct()


def upsert_users_table(spark: SparkSession, path: str, accepted: DataFrame) -> DataFrame:
    """Insert new authors and replace changed ones in the users table; returns the actions."""
    users = read_replaced(spark, path, USERS)
    actions = materialise(normalize.upsert_users(users, accepted), "user-actions")
    if actions.where("action != 'unchanged'").limit(1).count():
        replace_table(normalize.upserted_users_table(users, actions), path)
    return actions.select("user_id", "username", "account_desc", "observed_at", "action")


def save_user_changes(spark: SparkSession, path: str, changes: DataFrame) -> DataFrame:
    """Apply profile changes in order to the users table at ``path``; returns how each changed user ends up.

    Every snapshot of an absent user goes.  A present one gets its final
    profile as the latest snapshot and keeps the older ones.  The table is
    replaced at once, so an interrupted save leaves the old one, and saving
    the same changes again gives the same table.
    """
    users = read_replaced(spark, path, USERS)
    saved = materialise(ops.saved_user_changes(users, changes), "saved-users")
    final = saved.select("user_id", "present", F.col("observed_at").alias("saved_at"))
    kept = users.join(final, "user_id", "left").where(
        F.col("present").isNull() | (F.col("present") & (F.col("observed_at") < F.col("saved_at"))))
    replace_table(kept.select(*USER_NAMES).unionByName(saved.where("present").select(*USER_NAMES)), path)
    return saved


def erase_users(spark: SparkSession, wh: Warehouse, changes: DataFrame) -> DataFrame:
    """Remove deleted users with all their profiles and tweets; returns ``user_id, n_profiles, n_tweets``.

    A tweet belongs to a user if any of its rows has the user's id; all its
    rows go, here and in the tables that ``normalize_archive`` writes.  Its id is noted in the table ``erased`` first, so
    after an interruption another run finds what is left of it, also rows
    without a user.  A rerun removes nothing more and reports zeros.
    """
    ids = materialise(ops.users_to_erase(changes), "users-to-erase")
    wide = warehouse.read_wide_table(spark, wh.wide).select("tweet_id", "user_id")
    owned = materialise(wide.join(ids, "user_id", "left_semi").where("tweet_id IS NOT NULL").distinct(), "erased-tweets")
    users = read_replaced(spark, wh.users, USERS)
    count = lambda frame, name: frame.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))
    profiles = count(users.join(ids, "user_id", "left_semi"), "n_profiles")
    receipts = materialise(ids.join(profiles, "user_id", "left").join(count(owned, "n_tweets"), "user_id", "left").na.fill(0), "receipts")
    owned.write.mode("append").parquet(wh.erased)
    tweets = spark.read.schema("tweet_id long, user_id long").parquet(wh.erased).join(ids, "user_id", "left_semi").select("tweet_id").distinct()
    tweets = bounded_broadcast(tweets)
    for table in (wh.hashtags, wh.latest_tweets):
        if path_exists(spark, table):
            replace_table(ops.remove_ids(read_replaced(spark, table), tweets), table)
    if path_exists(spark, wh.history):
        replace_table(read_replaced(spark, wh.history).join(ids, "user_id", "left_anti"), wh.history)
    warehouse.rewrite_partitions(spark, wh.wide, tweets, lambda part: ops.remove_ids(part, tweets))
    replace_table(users.join(ids, "user_id", "left_anti").select(*users.columns), wh.users)
    return receipts
