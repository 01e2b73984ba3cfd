"""Reports on accounts, each with its documented default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tweetlake.operators import accounts
from tweetlake.session import use_utc
from tweetlake.sources.tables import read_table


def posting_rhythm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and how steadily every account posts; scripts never rest."""
    use_utc(spark)
    return accounts.posting_rhythm(read_table(spark, tables_dir, "tweet_rows"))


POSTING_RHYTHM_SQL = """
WITH posts AS (SELECT DISTINCT user_id, tweet_id, created_at, epoch_us(created_at) AS t FROM tweet_rows
               WHERE user_id IS NOT NULL AND tweet_id IS NOT NULL AND created_at IS NOT NULL),
spaced AS (SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t, tweet_id) AS gap FROM posts),
numbered AS (SELECT *, count(*) FILTER (gap >= 21600000000) OVER (PARTITION BY user_id ORDER BY t, tweet_id) AS run FROM spaced),
runs AS (SELECT user_id, (max(t) - min(t)) / 1e6 AS length FROM numbered GROUP BY user_id, run)
SELECT user_id, count(*), count(DISTINCT hour(created_at AT TIME ZONE 'UTC')), quantile_disc(gap, 0.5) / 1e6,
       (SELECT max(length) FROM runs r WHERE r.user_id = s.user_id)
FROM spaced s GROUP BY user_id
"""


def influential_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's influence in the network of who mentions whom."""
    return accounts.influential_accounts(read_table(spark, tables_dir, "tweet_rows"))
