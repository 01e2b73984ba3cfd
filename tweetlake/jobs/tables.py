"""Table-side jobs: normalisation, user upkeep, landing conversion and change requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlake.jobs.sql import (
    CONVERTED_CTE, EARLIEST_NEW, LATEST_PROFILE_ORDER, TWEET_LIST, WIDE_LIST, hashtag_entries_cte,
)
from tweetlake.operators import changes, conform, identity, normalize
from tweetlake.session import use_utc
from tweetlake.sources.tables import read_table


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def split_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 11 tweet columns of every stored row."""
    from tweetlake.operators.lookup import split_tweets as split

    return split(_read(spark, tables_dir, "tweet_rows"))


SPLIT_TWEETS_SQL = """
SELECT tweet_id, created_at, user_id, location, language, retweet_count, favourite_count,
       text, hashtags, coordinates, extracted_at FROM tweet_rows
"""


def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct author profiles of the wide table."""
    return normalize.distinct_users(_read(spark, tables_dir, "tweet_rows"))


DISTINCT_USERS_SQL = """
SELECT DISTINCT user_id, user_created_at, username, account_desc, n_following, n_followers,
       n_total_tweets FROM tweet_rows
"""


def distinct_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tweet records of the wide table."""
    return normalize.distinct_tweets(_read(spark, tables_dir, "tweet_rows"))


DISTINCT_TWEETS_SQL = """
SELECT DISTINCT tweet_id, created_at, user_id, location, language, retweet_count,
       favourite_count, text, hashtags, coordinates, extracted_at FROM tweet_rows
"""


def returning_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose author is in the users table."""
    return normalize.returning_users(_read(spark, tables_dir, "tweet_rows"),
                                     _read(spark, tables_dir, "user_profiles"))


RETURNING_USERS_SQL = """
SELECT * FROM tweet_rows t WHERE t.user_id IN (SELECT user_id FROM user_profiles)
"""


def new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct profiles of authors absent from the users table."""
    return normalize.new_users(_read(spark, tables_dir, "tweet_rows"),
                               _read(spark, tables_dir, "user_profiles"))


NEW_USERS_SQL = """
SELECT DISTINCT user_id, user_created_at, username, account_desc, n_following, n_followers,
       n_total_tweets FROM tweet_rows t
WHERE t.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM user_profiles u WHERE u.user_id = t.user_id)
"""


def accumulate_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known ids plus the distinct author ids of the wide table."""
    return normalize.accumulate_user_ids(_read(spark, tables_dir, "user_profiles"),
                                         _read(spark, tables_dir, "tweet_rows"))


ACCUMULATE_USER_IDS_SQL = """
SELECT user_id FROM user_profiles
UNION ALL
SELECT DISTINCT user_id FROM tweet_rows WHERE user_id IS NOT NULL
"""


def latest_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's latest profile snapshot."""
    return normalize.latest_user_profiles(_read(spark, tables_dir, "user_profiles"))


LATEST_USER_PROFILES_SQL = """
SELECT user_id, user_created_at, username, account_desc, n_following, n_followers,
       n_total_tweets, observed_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id
    ORDER BY observed_at DESC, username ASC NULLS FIRST, account_desc ASC NULLS FIRST,
             (CASE WHEN n_following IS NULL THEN 0 ELSE 1 END
              + CASE WHEN n_followers IS NULL THEN 0 ELSE 1 END
              + CASE WHEN n_total_tweets IS NULL THEN 0 ELSE 1 END) DESC,
             user_created_at ASC NULLS FIRST, n_following ASC NULLS FIRST,
             n_followers ASC NULLS FIRST, n_total_tweets ASC NULLS FIRST) AS rn
  FROM user_profiles)
WHERE rn = 1
"""


def update_language_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language catalogue extended with languages first seen in the wide table."""
    return normalize.update_language_catalog(_read(spark, tables_dir, "known_languages"),
                                             _read(spark, tables_dir, "tweet_rows"))


UPDATE_LANGUAGE_CATALOG_SQL = """
SELECT language, first_seen FROM known_languages
UNION ALL
SELECT language, min(created_at) AS first_seen FROM tweet_rows
WHERE language IS NOT NULL AND language NOT IN (SELECT language FROM known_languages)
GROUP BY language
"""


def hashtag_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per parsed tag entry of each tweet."""
    return normalize.hashtag_table(_read(spark, tables_dir, "tweet_rows"))


HASHTAG_TABLE_SQL = f"""
WITH {hashtag_entries_cte("tweet_id IS NOT NULL")}
SELECT DISTINCT tweet_id, position, tag, start_index, end_index FROM tags
"""


def username_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account ids grouped by chains of shared usernames."""
    return identity.username_identity_groups(_read(spark, tables_dir, "tweet_rows"),
                                             _read(spark, tables_dir, "user_profiles"))


USERNAME_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT user_id, username FROM (
    SELECT user_id, username FROM tweet_rows UNION ALL SELECT user_id, username FROM user_profiles)
  WHERE user_id IS NOT NULL AND username IS NOT NULL),
labels(user_id, label) USING KEY (user_id) AS (
  SELECT user_id, min(user_id) FROM edges GROUP BY user_id
  UNION
  (WITH name_min AS (
     SELECT e.username, min(l.label) AS m FROM recurring.labels l JOIN edges e ON e.user_id = l.user_id
     GROUP BY e.username),
   user_min AS (
     SELECT e.user_id, min(n.m) AS m FROM edges e JOIN name_min n ON n.username = e.username
     GROUP BY e.user_id)
   SELECT u.user_id, u.m FROM user_min u JOIN recurring.labels l ON l.user_id = u.user_id
   WHERE u.m < l.label))
SELECT user_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size FROM labels
"""


def authorize_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each change request is signed by an administrator."""
    return changes.authorize_requests(_read(spark, tables_dir, "tweet_requests"),
                                      _read(spark, tables_dir, "admin_accounts"))


AUTHORIZE_REQUESTS_SQL = """
SELECT r.request_id, r.seq, r.principal,
       EXISTS (SELECT 1 FROM admin_accounts a
               WHERE a.principal = r.principal AND a.credential_digest = r.credential_digest)
       AS authorized
FROM tweet_requests r
"""


def apply_user_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users table after the latest change per user."""
    return changes.apply_user_changes(_read(spark, tables_dir, "user_profiles"),
                                      _read(spark, tables_dir, "profile_changes"))


APPLY_USER_CHANGES_SQL = f"""
WITH ch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS rn
    FROM profile_changes WHERE op IN ('create', 'update', 'delete'))
  WHERE rn = 1),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {LATEST_PROFILE_ORDER}) AS rn
    FROM user_profiles)
  WHERE rn = 1),
joined AS (
  SELECT c.*, (c.op = 'update' AND l.user_id IS NOT NULL) AS is_update,
         l.user_created_at AS l_created, l.username AS l_username, l.account_desc AS l_desc,
         l.n_following AS l_following, l.n_followers AS l_followers, l.n_total_tweets AS l_total
  FROM ch c LEFT JOIN latest l ON l.user_id = c.user_id
  WHERE c.op <> 'delete')
SELECT user_id, user_created_at, username, account_desc, n_following, n_followers, n_total_tweets,
       observed_at
FROM user_profiles WHERE user_id NOT IN (SELECT user_id FROM ch)
UNION ALL
SELECT user_id,
       CASE WHEN is_update THEN l_created END,
       CASE WHEN is_update THEN coalesce(username, l_username) ELSE username END,
       CASE WHEN is_update THEN coalesce(account_desc, l_desc) ELSE account_desc END,
       CASE WHEN is_update THEN coalesce(n_following, l_following) ELSE n_following END,
       CASE WHEN is_update THEN coalesce(n_followers, l_followers) ELSE n_followers END,
       CASE WHEN is_update THEN l_total END,
       changed_at
FROM joined
"""


def conform_raw_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing record converted to wide-table columns, with ``accepted``."""
    return conform.conform_raw_columns(_read(spark, tables_dir, "landing_records"))


CONFORM_RAW_COLUMNS_SQL = f"""
WITH {CONVERTED_CTE}
SELECT file_path, line_no, {WIDE_LIST}, reason IS NULL AS accepted FROM converted
"""


def landing_reject_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing records the loader quarantines, with the first failing column."""
    return conform.rejected_records(_read(spark, tables_dir, "landing_records"))


LANDING_REJECT_ROWS_SQL = f"""
WITH {CONVERTED_CTE}
SELECT file_path, line_no, reason FROM converted WHERE reason IS NOT NULL
"""


def new_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing tweets not stored yet, one row each from the earliest extraction."""
    accepted = conform.accepted_records(_read(spark, tables_dir, "landing_records"))
    return normalize.new_tweets(accepted, _read(spark, tables_dir, "tweet_rows"))


NEW_TWEETS_SQL = f"""
WITH {CONVERTED_CTE}, accepted AS (SELECT * FROM converted WHERE reason IS NULL), {EARLIEST_NEW}
SELECT {TWEET_LIST} FROM earliest WHERE rn = 1
"""


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing file paths the ledger does not list."""
    from tweetlake.sources.landing import pending_files as pending

    records = _read(spark, tables_dir, "landing_records")
    manifest = records.select(F.col("file_path").alias("file")).distinct()
    return pending(manifest, _read(spark, tables_dir, "file_ledger"))


PENDING_FILES_SQL = """
SELECT DISTINCT file_path AS file FROM landing_records
WHERE file_path NOT IN (SELECT file_name FROM file_ledger WHERE file_name IS NOT NULL)
"""
