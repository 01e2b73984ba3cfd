"""Reports on what happens in the archive, each with its documented default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tweetlake.jobs.sql import hashtag_entries_cte
from tweetlake.operators import activity, topics
from tweetlake.session import scratch_folder, use_utc
from tweetlake.sources.tables import read_table


def _tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "tweet_rows")


def activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets and authors by day, language and country with all subtotals, written as a table and read back."""
    summary = activity.activity_summary(_tweets(spark, tables_dir), read_table(spark, tables_dir, "country_aliases"))
    path = scratch_folder(spark, "activity")
    summary.write.parquet(path)
    return spark.read.parquet(path)


ACTIVITY_SUMMARY_SQL = r"""
WITH places AS (SELECT DISTINCT location, regexp_extract_all(lower(replace(location, 'İ', 'i̇')), '[\p{L}\p{N}]+') AS w FROM tweet_rows
                WHERE location IS NOT NULL),
phrases AS (
  SELECT location, 1 AS len, unnest(range(len(w))) AS pos, unnest(w) AS phrase FROM places
  UNION ALL
  SELECT location, 2, unnest(range(len(w) - 1)), unnest([w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))]) FROM places
  WHERE len(w) > 1),
countries AS (SELECT location, arg_max(country, len * 1000000 + pos) AS country
              FROM phrases JOIN country_aliases ON alias = phrase GROUP BY location),
facts AS (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, language, country, tweet_id, user_id
          FROM tweet_rows LEFT JOIN countries USING (location) WHERE created_at IS NOT NULL)
SELECT day, language, country, grouping(day) = 1, grouping(language) = 1, grouping(country) = 1,
       count(DISTINCT tweet_id), count(DISTINCT user_id)
FROM facts GROUP BY CUBE (day, language, country)
"""


def trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's ten hashtags that rise most over the week before."""
    return activity.trending_hashtags(_tweets(spark, tables_dir))


TRENDING_HASHTAGS_SQL = f"""
WITH {hashtag_entries_cte("created_at IS NOT NULL")},
uses AS (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, tag, count(DISTINCT tweet_id) AS uses FROM tags GROUP BY ALL),
counted AS (SELECT u.day, u.tag, u.uses, coalesce(CAST(sum(p.uses) AS BIGINT), 0) AS prior_uses
            FROM uses u LEFT JOIN uses p ON p.tag = u.tag AND p.day BETWEEN u.day - 7 AND u.day - 1 GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY 7 * uses - prior_uses DESC, tag) AS position
           FROM counted WHERE 7 * uses > prior_uses)
SELECT day, position, tag, uses, prior_uses FROM ranked WHERE position <= 10
"""


def related_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten tags most closely related to every hashtag."""
    return activity.related_hashtags(_tweets(spark, tables_dir))


RELATED_HASHTAGS_SQL = f"""
WITH {hashtag_entries_cte("tweet_id IS NOT NULL")},
uses AS (SELECT DISTINCT tweet_id, tag FROM tags),
sizes AS (SELECT tag, count(*) AS n FROM uses GROUP BY tag),
pairs AS (SELECT a.tag, b.tag AS related, count(*) AS n_both FROM uses a JOIN uses b USING (tweet_id) WHERE a.tag <> b.tag GROUP BY ALL),
scored AS (SELECT p.*, round(n_both * ln(n_both * (SELECT count(DISTINCT tweet_id) FROM uses)::DOUBLE / (a.n * b.n)), 6) AS score
           FROM pairs p JOIN sizes a ON a.tag = p.tag JOIN sizes b ON b.tag = p.related),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY score DESC, related) AS position FROM scored WHERE score > 0)
SELECT tag, position, related, n_both, score FROM ranked WHERE position <= 10
"""


def top_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most reposted tweets of every day."""
    return activity.top_tweets(_tweets(spark, tables_dir))


TOP_TWEETS_SQL = """
WITH counted AS (SELECT tweet_id, CAST(min(created_at) AT TIME ZONE 'UTC' AS DATE) AS day, max(retweet_count) AS retweet_count
                 FROM tweet_rows GROUP BY tweet_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY retweet_count DESC, tweet_id) AS position FROM counted
           WHERE day IS NOT NULL AND retweet_count IS NOT NULL),
latest AS (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY extracted_at DESC NULLS LAST, text DESC NULLS LAST,
                                        username DESC NULLS LAST) AS rn FROM tweet_rows)
SELECT day, position, r.tweet_id, r.retweet_count, text, username
FROM ranked r JOIN latest l ON l.tweet_id = r.tweet_id AND l.rn = 1 WHERE position <= 10
"""


def engagement_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reposts and likes gained between successive captures of a tweet."""
    return activity.engagement_growth(_tweets(spark, tables_dir))


ENGAGEMENT_GROWTH_SQL = """
WITH captures AS (SELECT tweet_id, extracted_at, max(retweet_count) AS r, max(favourite_count) AS f FROM tweet_rows
                  WHERE extracted_at IS NOT NULL GROUP BY ALL),
grown AS (SELECT tweet_id, extracted_at, lag(extracted_at) OVER w AS previous_at, r - lag(r) OVER w AS retweets_gained,
                 f - lag(f) OVER w AS favourites_gained
          FROM captures WINDOW w AS (PARTITION BY tweet_id ORDER BY extracted_at))
SELECT *, retweets_gained / ((epoch_us(extracted_at) - epoch_us(previous_at)) / 3.6e9) FROM grown WHERE previous_at IS NOT NULL
"""


def copied_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts that at least two accounts post alike, and who posted them first."""
    return activity.copied_texts(_tweets(spark, tables_dir))


COPIED_TEXTS_SQL = r"""
WITH posts AS (SELECT array_to_string(regexp_extract_all(lower(replace(text, 'İ', 'i̇')), '[\p{L}\p{N}]+'), ' ') AS words, user_id, tweet_id, created_at
               FROM tweet_rows WHERE user_id IS NOT NULL AND text IS NOT NULL),
firsts AS (SELECT words, min(created_at) AS first_at FROM posts GROUP BY words)
SELECT words, count(DISTINCT user_id), count(DISTINCT tweet_id), any_value(first_at),
       min(user_id) FILTER (created_at = first_at)
FROM posts JOIN firsts USING (words) WHERE words <> '' GROUP BY words HAVING count(DISTINCT user_id) > 1
"""


def discover_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the archive's topics and return every tweet's main one."""
    return topics.discover_topics(_tweets(spark, tables_dir))
