"""Normalisation of the wide table into tweets, users, languages and hashtags.

"One row per key" choices are aggregations of a struct whose leading fields
are the ordering (``min``/``max`` over structs order field by field, nulls
first).  They aggregate partially in every task before the shuffle, so a key
repeated across a third of the table still sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetlake.functions.hashtags import parse_hashtags
from tweetlake.schemas import PROFILE_NAMES, TWEET_NAMES, USER_NAMES
from tweetlake.session import BROADCAST_MAX_ROWS, cut_lineage


def _unpack(df: DataFrame, struct_col: str, names: list[str]) -> DataFrame:
    return df.select(*[F.col(f"{struct_col}.{n}").alias(n) for n in names])


def distinct_users(df: DataFrame) -> DataFrame:
    """Distinct author profiles over the seven profile columns; nulls compare equal."""
    return df.select(*PROFILE_NAMES).distinct()


def distinct_tweets(df: DataFrame) -> DataFrame:
    """Distinct tweet records over the 11 tweet columns; a later extraction stays its own row."""
    return df.select(*TWEET_NAMES).distinct()


def known_ids(users: DataFrame) -> DataFrame:
    """Non-null user ids of a users table, for semi- and anti-joins (which never multiply rows)."""
    return users.select("user_id").where(F.col("user_id").isNotNull())


def stored_among(stored: DataFrame, candidates: DataFrame, key: str = "tweet_id",
                 stored_key: str = "tweet_id") -> DataFrame:
    """Distinct values of ``candidates[key]`` that occur in ``stored[stored_key]``.

    Meant for a small batch of ids checked against a very large table: when a
    row count proves the candidate ids small they are broadcast into an inner
    join that scans only the stored key column, so the large table is never
    shuffled; otherwise both sides are shuffled in a semi-join.
    """
    ids = candidates.select(F.col(key).alias("__id")).where(F.col("__id").isNotNull()).distinct()
    keys = stored.select(F.col(stored_key).alias("__id")).where(F.col("__id").isNotNull())
    n = ids.count()
    if n <= BROADCAST_MAX_ROWS:
        found = keys.join(F.broadcast(ids), "__id").distinct()
    else:
        found = ids.join(keys, "__id", "left_semi")
    return found.withColumnRenamed("__id", key)


def returning_users(batch: DataFrame, users: DataFrame) -> DataFrame:
    """Batch rows whose author id is already known; each row kept once however many snapshots match."""
    return batch.join(known_ids(users), "user_id", "left_semi").select(*batch.columns)


def new_users(batch: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct profiles of batch authors whose non-null id is not yet known.

    Profiles are deduplicated before the anti-join, so a prolific author's
    rows shrink to a few snapshots before any shuffle of the join.
    """
    profiles = batch.where(F.col("user_id").isNotNull()).select(*PROFILE_NAMES).distinct()
    return profiles.join(known_ids(users), "user_id", "left_anti").select(*PROFILE_NAMES)


def accumulate_user_ids(known: DataFrame, batch: DataFrame) -> DataFrame:
    """Known ids (one per row, repeats kept) plus each distinct non-null batch author id."""
    batch_ids = batch.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return known.select("user_id").unionByName(batch_ids)


def _latest_profile_key() -> Column:
    counters = ["n_following", "n_followers", "n_total_tweets"]
    n_present = sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in counters)
    # Largest observed_at first (negated), then smallest username and
    # account_desc with nulls first, then the most non-null counters.
    return F.struct(
        (-F.unix_micros("observed_at")).alias("k0"),
        F.col("username").alias("k1"),
        F.col("account_desc").alias("k2"),
        (-n_present).alias("k3"),
        *[F.col(c) for c in USER_NAMES],
    )


def latest_user_profiles(users: DataFrame) -> DataFrame:
    """Each account's current profile: its latest snapshot, ties broken as documented in ``_latest_profile_key``."""
    best = users.groupBy("user_id").agg(F.min(_latest_profile_key()).alias("best"))
    return _unpack(best, "best", USER_NAMES)


def update_language_catalog(catalog: DataFrame, df: DataFrame) -> DataFrame:
    """The catalogue plus each non-null tweet language it lacks, first seen at its earliest tweet."""
    seen = df.where(F.col("language").isNotNull()).groupBy("language").agg(
        F.min("created_at").alias("first_seen")
    )
    fresh = seen.join(catalog.select("language"), "language", "left_anti")
    return catalog.select("language", "first_seen").unionByName(fresh)


def hashtag_table(df: DataFrame) -> DataFrame:
    """One row per tag entry of each tweet: ``(tweet_id, position, tag, start_index, end_index)``.

    Entries are parsed where the rows are and deduplicated in one aggregation
    that combines map-side, so a tweet extracted many times sends each of its
    entries once per task through a single shuffle of narrow rows.
    """
    pairs = df.where(F.col("tweet_id").isNotNull())
    entries = pairs.select(
        "tweet_id", F.posexplode(parse_hashtags(F.col("hashtags"))).alias("position", "e")
    )
    table = entries.select(
        "tweet_id",
        F.col("position").cast("int").alias("position"),
        F.col("e.text").alias("tag"),
        F.get("e.indices", F.lit(0)).alias("start_index"),
        F.get("e.indices", F.lit(1)).alias("end_index"),
    )
    return table.distinct()


def compact_tweets(df: DataFrame) -> DataFrame:
    """One row per non-null tweet id: its latest extraction (then largest row id; nulls lowest).

    Columns beyond the 18 (such as the source file) are carried along.
    """
    key = F.struct(F.col("extracted_at").alias("k0"), F.col("row_id").alias("k1"),
                   *[F.col(c) for c in df.columns])
    best = df.where(F.col("tweet_id").isNotNull()).groupBy("tweet_id").agg(F.max(key).alias("best"))
    return _unpack(best, "best", df.columns)


def earliest_extractions(records: DataFrame) -> DataFrame:
    """One row per tweet id from its earliest extraction (extracted_at, then file_path, then line_no)."""
    key = F.struct(
        F.col("extracted_at").alias("k0"), F.col("file_path").alias("k1"),
        F.col("line_no").alias("k2"), *[F.col(c) for c in TWEET_NAMES],
    )
    best = records.groupBy("tweet_id").agg(F.min(key).alias("best"))
    return _unpack(best, "best", TWEET_NAMES)


def new_tweets(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Tweets of an accepted batch not yet stored, one row each from the earliest extraction.

    The batch is reduced to one row per id first and checkpointed, so the
    size check and the result share one conversion of the batch; the ids
    already stored are then found by scanning just the stored ``tweet_id``
    column (see ``stored_among``).
    """
    earliest = cut_lineage(earliest_extractions(accepted.where(F.col("tweet_id").isNotNull())))
    return earliest.join(stored_among(stored, earliest), "tweet_id", "left_anti").select(*TWEET_NAMES)


def batch_snapshots(accepted: DataFrame) -> DataFrame:
    """Per batch author: the profile of the record with the largest extracted_at, then tweet_id, username, description."""
    key = F.struct(
        F.col("extracted_at").alias("k0"), F.col("tweet_id").alias("k1"),
        F.col("username").alias("k2"), F.col("account_desc").alias("k3"),
        *[F.col(c) for c in PROFILE_NAMES], F.col("extracted_at"),
    )
    best = accepted.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max(key).alias("best")
    )
    return _unpack(best, "best", PROFILE_NAMES + ["extracted_at"])


def upsert_users(users: DataFrame, accepted: DataFrame) -> DataFrame:
    """Tag each batch author ``insert``, ``update`` or ``unchanged`` against the stored profiles.

    ``update`` needs a batch snapshot newer than the stored one and a changed
    username or description (null equals only null); counter changes alone
    never update.  The frame also carries the batch profile for writing.
    """
    batch = batch_snapshots(accepted)
    touched = users.join(batch.select("user_id"), "user_id", "left_semi")
    stored = latest_user_profiles(touched).select(
        "user_id", F.col("username").alias("s_username"),
        F.col("account_desc").alias("s_account_desc"), F.col("observed_at").alias("s_observed_at"),
    )
    joined = batch.join(stored, "user_id", "left")
    changed = ~(F.col("username").eqNullSafe(F.col("s_username"))
                & F.col("account_desc").eqNullSafe(F.col("s_account_desc")))
    action = (
        F.when(F.col("s_observed_at").isNull(), F.lit("insert"))
        .when((F.col("extracted_at") > F.col("s_observed_at")) & changed, F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(*PROFILE_NAMES, F.col("extracted_at").alias("observed_at"),
                         action.alias("action"))


def upserted_users_table(users: DataFrame, actions: DataFrame) -> DataFrame:
    """The users table after ``upsert_users``: inserts added, updated authors' latest snapshots replaced.

    Older snapshots stay: they hold the names an account used before.
    """
    changed = actions.where(F.col("action").isin("insert", "update"))
    touched = users.join(changed.select("user_id"), "user_id", "left_semi")
    latest = latest_user_profiles(touched).select(*[F.col(c).alias(f"old_{c}") for c in USER_NAMES])
    same = [F.col("user_id") == F.col("old_user_id"), *[F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in USER_NAMES[1:]]]
    kept = users.join(latest, same, "left_anti")
    return kept.select(*USER_NAMES).unionByName(changed.select(*USER_NAMES))


def language_catalog(df: DataFrame) -> DataFrame:
    """Every non-null tweet language with its earliest creation time."""
    return df.where(F.col("language").isNotNull()).groupBy("language").agg(F.min("created_at").alias("first_seen"))


def profile_history(df: DataFrame, users: DataFrame) -> DataFrame:
    """The versions of every account's profile: ``user_id, username, account_desc, valid_from, valid_to``.

    Snapshots come from the wide table's captures and from stored profiles; of
    several at one instant the largest counts.  Successive ones with the same
    name and description form a version, which ends when the next begins; the
    last has no end.

    An account's days are reduced to the snapshots that change something
    before they are brought together, so an account with a large share of the
    rows is spread over many tasks.
    """
    counters = ["n_following", "n_followers", "n_total_tweets"]
    shot = lambda frame, time: frame.where(F.col("user_id").isNotNull() & F.col(time).isNotNull()).groupBy(
        "user_id", F.col(time).alias("valid_from")).agg(F.max(F.struct("username", "account_desc", *counters)).alias("p"))
    shots = shot(df, "extracted_at").unionByName(shot(users, "observed_at")).groupBy("user_id", "valid_from").agg(F.max("p").alias("p"))
    rows = shots.select("user_id", "p.username", "p.account_desc", "valid_from", F.to_date("valid_from").alias("day"))
    profile = F.struct("username", "account_desc")

    def changes(frame: DataFrame, *keys: str) -> DataFrame:
        before = F.lag(profile).over(Window.partitionBy(*keys).orderBy("valid_from"))
        return frame.withColumn("same", before.isNotNull() & before.eqNullSafe(profile)).where(~F.col("same")).drop("same")

    versions = changes(changes(rows, "user_id", "day"), "user_id")
    until = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from"))
    return versions.select("user_id", "username", "account_desc", "valid_from", until.alias("valid_to"))
