"""Jobs that write tables derived from the archive, and the comparison of what was loaded with what is there."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from tweetlake.jobs.sql import CONVERTED_CTE
from tweetlake.operators import search_index
from tweetlake.operators.loads import reconcile_loads as reconcile
from tweetlake.plans import loads
from tweetlake.plans.layout import Warehouse
from tweetlake.plans.publish import publish_archive as publish
from tweetlake.session import scratch_folder, use_utc
from tweetlake.sources.tables import read_table


def ranked_search(spark: SparkSession, tables_dir: str, words: tuple[str, ...] = ("ukraine", "київ", "quololo")) -> DataFrame:
    """Index all tweet texts and return those with one of ``words``, scored by relevance."""
    use_utc(spark)
    path = scratch_folder(spark, "word-index")
    search_index.write_word_index(read_table(spark, tables_dir, "tweet_rows"), path)
    return search_index.ranked_search(spark, path, list(words))


RANKED_SEARCH_SQL = r"""
WITH docs AS (SELECT DISTINCT tweet_id, text, regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '[\p{L}\p{N}]+') AS w FROM tweet_rows WHERE text IS NOT NULL),
hits AS (SELECT tweet_id, text, len(w) AS l, q, len([x FOR x IN w IF x = q]) AS f
         FROM docs, (SELECT unnest(['ukraine', 'київ', 'quololo']) AS q) WHERE list_contains(w, q)),
holders AS (SELECT q, count(*) AS n FROM hits GROUP BY q),
totals AS (SELECT count(*) AS n_docs, avg(len(w)) AS a FROM docs)
SELECT tweet_id, text, sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a)))
FROM hits JOIN holders USING (q), totals GROUP BY tweet_id, text
"""


def normalize_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write users history, latest tweets, hashtags and languages, and return the history of profiles."""
    use_utc(spark)
    tweets, users = (read_table(spark, tables_dir, name) for name in ("tweet_rows", "user_profiles"))
    return loads.normalize_archive(spark, tweets, users, Warehouse(scratch_folder(spark, "warehouse")))


NORMALIZE_ARCHIVE_SQL = """
WITH shots AS (
  SELECT user_id, extracted_at AS seen, username, account_desc, n_following, n_followers, n_total_tweets FROM tweet_rows
  UNION ALL
  SELECT user_id, observed_at, username, account_desc, n_following, n_followers, n_total_tweets FROM user_profiles),
picked AS (SELECT *, row_number() OVER (PARTITION BY user_id, seen ORDER BY username DESC NULLS LAST, account_desc DESC NULLS LAST) AS rn
           FROM shots WHERE user_id IS NOT NULL AND seen IS NOT NULL),
marked AS (SELECT *, row_number() OVER w > 1 AND username IS NOT DISTINCT FROM lag(username) OVER w
                  AND account_desc IS NOT DISTINCT FROM lag(account_desc) OVER w AS same
           FROM picked WHERE rn = 1 WINDOW w AS (PARTITION BY user_id ORDER BY seen))
SELECT user_id, username, account_desc, seen, lead(seen) OVER (PARTITION BY user_id ORDER BY seen) FROM marked WHERE NOT same
"""


def reconcile_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file in the landing folder or the ledger, with what it holds and what of it is stored."""
    use_utc(spark)
    return reconcile(*(read_table(spark, tables_dir, name) for name in ("landing_records", "file_ledger", "tweet_rows")))


RECONCILE_LOADS_SQL = f"""
WITH {CONVERTED_CTE},
files AS (SELECT file_path AS f FROM landing_records UNION SELECT file_name FROM file_ledger),
held AS (SELECT DISTINCT file_path, tweet_id, tweet_id IN (SELECT tweet_id FROM tweet_rows) AS stored FROM converted WHERE reason IS NULL)
SELECT f, f IN (SELECT file_path FROM landing_records), (SELECT count(*) FROM file_ledger WHERE file_name = f),
       (SELECT count(*) FROM held WHERE file_path = f), (SELECT count(*) FROM held WHERE file_path = f AND stored)
FROM files
"""


def publish_archive(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """Write a copy of all tweets under pseudonyms; without a ``secret`` nobody can link it to another copy."""
    use_utc(spark)
    tweets, aliases = (read_table(spark, tables_dir, name) for name in ("tweet_rows", "country_aliases"))
    return publish(tweets, aliases, secret or secrets.token_bytes(32), f"{scratch_folder(spark, 'published')}/tweets")
