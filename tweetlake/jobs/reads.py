"""Read-side jobs: lookups, searches, random picks and reports over ``tweet_rows``.

Default parameters are the API's representative inputs: the 25 to 26
February 2024 interval, language ``en``, the ``NightDesk_Wire`` account,
location term ``us``, search term ``ukraine`` and the pattern ``київ``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tweetlake.jobs.sql import hashtag_entries_cte, tag_list_sql
from tweetlake.operators import approx, language_model, lookup, places, reports, sampling
from tweetlake.session import use_utc
from tweetlake.sources.tables import read_table

START = dt.datetime(2024, 2, 25, 0, 0, 0, tzinfo=dt.timezone.utc)
END = dt.datetime(2024, 2, 26, 0, 0, 0, tzinfo=dt.timezone.utc)
LANGUAGE = "en"
USERNAME = "NightDesk_Wire"
LOCATION_TERM = "us"
SEARCH_TERM = "ukraine"
PATTERN = "київ"
LOOKUP_IDS = [1497000000000000001, 111]


def tweet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "tweet_rows")


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "user_profiles")


_INTERVAL = "created_at BETWEEN TIMESTAMPTZ '2024-02-25 00:00:00+00' AND TIMESTAMPTZ '2024-02-26 00:00:00+00'"
_POSTED = "strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')"
_BRIEF = "tweet_id AS id, text, username AS \"user\""
_BRIEF_ORDER = "ORDER BY id ASC NULLS FIRST, text ASC NULLS FIRST, \"user\" ASC NULLS FIRST"
_DETAIL = f"tweet_id, user_id, text, {_POSTED} AS posted_time, language"
_DETAIL_ORDER = ("ORDER BY tweet_id ASC NULLS FIRST, user_id ASC NULLS FIRST, text ASC NULLS FIRST, "
                 "posted_time ASC NULLS FIRST, language ASC NULLS FIRST")


def language_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets per language created between 25 and 26 February 2024."""
    return reports.language_frequency(tweet_rows(spark, tables_dir), START, END)


LANGUAGE_FREQUENCY_SQL = f"""
SELECT language, count(language) AS frequency
FROM tweet_rows WHERE {_INTERVAL}
GROUP BY language
"""


def location_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets per raw author location created between 25 and 26 February 2024."""
    return reports.location_frequency(tweet_rows(spark, tables_dir), START, END)


LOCATION_FREQUENCY_SQL = f"""
SELECT location, count(location) AS frequency
FROM tweet_rows WHERE {_INTERVAL}
GROUP BY location
"""


def daily_language_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language counts per UTC day over the whole archive."""
    return reports.daily_language_frequency(tweet_rows(spark, tables_dir))


DAILY_LANGUAGE_FREQUENCY_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, language, count(language) AS frequency
FROM tweet_rows WHERE created_at IS NOT NULL
GROUP BY 1, 2
"""


def tweets_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brief results of tweets in English, first 1000 by output columns."""
    return lookup.by_language(tweet_rows(spark, tables_dir), LANGUAGE)


TWEETS_BY_LANGUAGE_SQL = f"""
SELECT {_BRIEF} FROM tweet_rows WHERE language = 'en' {_BRIEF_ORDER} LIMIT 1000
"""


def tweets_by_language_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brief results of English tweets created between 25 and 26 February 2024."""
    return lookup.by_language_interval(tweet_rows(spark, tables_dir), LANGUAGE, START, END)


TWEETS_BY_LANGUAGE_INTERVAL_SQL = f"""
SELECT {_BRIEF} FROM tweet_rows WHERE language = 'en' AND {_INTERVAL} {_BRIEF_ORDER} LIMIT 1000
"""


def tweets_by_username(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brief results of tweets posted as ``NightDesk_Wire``."""
    return lookup.by_username(tweet_rows(spark, tables_dir), USERNAME)


TWEETS_BY_USERNAME_SQL = f"""
SELECT {_BRIEF} FROM tweet_rows WHERE username = 'NightDesk_Wire' {_BRIEF_ORDER} LIMIT 1000
"""


def tweets_by_username_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail results of tweets posted as ``NightDesk_Wire``, first 3."""
    return lookup.by_username_detail(tweet_rows(spark, tables_dir), USERNAME)


TWEETS_BY_USERNAME_DETAIL_SQL = f"""
SELECT {_DETAIL} FROM tweet_rows WHERE username = 'NightDesk_Wire' {_DETAIL_ORDER} LIMIT 3
"""


def tweets_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brief results of tweets whose author location contains ``us``."""
    return lookup.by_location(tweet_rows(spark, tables_dir), LOCATION_TERM)


TWEETS_BY_LOCATION_SQL = f"""
SELECT {_BRIEF} FROM tweet_rows WHERE location LIKE '%us%' {_BRIEF_ORDER} LIMIT 1000
"""


def search_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brief results of tweets whose username or text contains ``ukraine``."""
    return lookup.search_like(tweet_rows(spark, tables_dir), SEARCH_TERM)


SEARCH_LIKE_SQL = f"""
SELECT {_BRIEF} FROM tweet_rows
WHERE username LIKE '%ukraine%' OR text LIKE '%ukraine%' {_BRIEF_ORDER} LIMIT 1000
"""


def search_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail results of tweets whose text matches ``київ`` in any case, first 3."""
    return lookup.search_regex(tweet_rows(spark, tables_dir), PATTERN)


_REGEX_HIT = "regexp_matches(text, 'київ', 'i')"

SEARCH_REGEX_SQL = f"""
SELECT {_DETAIL} FROM tweet_rows WHERE {_REGEX_HIT} {_DETAIL_ORDER} LIMIT 3
"""


def by_location_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail results for location ``us`` between 25 and 26 February 2024."""
    return lookup.by_location_interval(tweet_rows(spark, tables_dir), LOCATION_TERM, START, END)


BY_LOCATION_INTERVAL_SQL = f"""
SELECT {_DETAIL} FROM tweet_rows WHERE location LIKE '%us%' AND {_INTERVAL} {_DETAIL_ORDER} LIMIT 1000
"""


def tweets_in_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored rows created between 25 and 26 February 2024, every column."""
    return lookup.by_interval(tweet_rows(spark, tables_dir), START, END)


TWEETS_IN_INTERVAL_SQL = f"""
SELECT * FROM tweet_rows WHERE {_INTERVAL}
"""


def project_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole table as brief results."""
    return lookup.project_brief(tweet_rows(spark, tables_dir))


PROJECT_BRIEF_SQL = f"SELECT {_BRIEF} FROM tweet_rows"


def project_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole table as detail results."""
    return lookup.project_detail(tweet_rows(spark, tables_dir))


PROJECT_DETAIL_SQL = f"SELECT {_DETAIL} FROM tweet_rows"


def random_tweet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One uniformly drawn row as a brief result."""
    return sampling.random_tweet(tweet_rows(spark, tables_dir))


def random_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One uniformly drawn English tweet as a detail result."""
    return sampling.random_by_language(tweet_rows(spark, tables_dir), LANGUAGE)


def random_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One uniformly drawn tweet of 25 to 26 February 2024 as a detail result."""
    return sampling.random_by_interval(tweet_rows(spark, tables_dir), START, END)


def random_language_tweet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random language of the interval, then a random tweet of it, as a detail result."""
    return sampling.random_language_tweet(tweet_rows(spark, tables_dir), START, END)


def user_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored snapshot of two user ids, one of them absent."""
    return lookup.user_lookup(user_profiles(spark, tables_dir), LOOKUP_IDS)


USER_LOOKUP_SQL = "SELECT * FROM user_profiles WHERE user_id IN (1497000000000000001, 111)"


def user_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets of every account that has held ``NightDesk_Wire``, first 1000."""
    return lookup.user_timeline(user_profiles(spark, tables_dir), tweet_rows(spark, tables_dir),
                                USERNAME)


USER_TIMELINE_SQL = f"""
SELECT tweet_id, user_id, username, text, {tag_list_sql("hashtags")} AS hashtags, created_at
FROM tweet_rows
WHERE user_id IN (SELECT user_id FROM user_profiles WHERE username = 'NightDesk_Wire')
ORDER BY tweet_id ASC NULLS FIRST, user_id ASC NULLS FIRST, username ASC NULLS FIRST,
         text ASC NULLS FIRST, hashtags ASC NULLS FIRST, created_at ASC NULLS FIRST
LIMIT 1000
"""


def ambiguous_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames held by two or more account ids."""
    return reports.ambiguous_usernames(user_profiles(spark, tables_dir))


AMBIGUOUS_USERNAMES_SQL = """
SELECT username, count(DISTINCT user_id) AS n_ids FROM user_profiles
WHERE username IS NOT NULL AND user_id IS NOT NULL
GROUP BY username HAVING count(DISTINCT user_id) >= 2
"""


def username_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last use and row count of every (account, username) pair."""
    return reports.username_history(tweet_rows(spark, tables_dir))


USERNAME_HISTORY_SQL = """
SELECT user_id, username, min(created_at) AS first_seen, max(created_at) AS last_seen,
       count(*) AS n_rows
FROM tweet_rows WHERE user_id IS NOT NULL AND username IS NOT NULL
GROUP BY user_id, username
"""


def hashtag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag uses among tweets created between 25 and 26 February 2024."""
    return reports.hashtag_frequency(tweet_rows(spark, tables_dir), START, END)


HASHTAG_FREQUENCY_SQL = f"""
WITH {hashtag_entries_cte(_INTERVAL)}
SELECT tag, count(*) AS frequency FROM tags GROUP BY tag
"""


def search_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages among all tweets matching ``київ``."""
    return reports.search_languages(tweet_rows(spark, tables_dir), PATTERN)


SEARCH_LANGUAGES_SQL = f"""
SELECT language, count(language) AS frequency FROM tweet_rows WHERE {_REGEX_HIT} GROUP BY language
"""


def search_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over all tweets matching ``київ``."""
    return reports.search_word_frequency(tweet_rows(spark, tables_dir), PATTERN)


_WORDS = r"'[\p{L}\p{N}]+'"

SEARCH_WORD_FREQUENCY_SQL = f"""
SELECT word, count(*) AS frequency
FROM (SELECT unnest(regexp_extract_all(lower(text), {_WORDS})) AS word FROM tweet_rows WHERE {_REGEX_HIT})
GROUP BY word
"""


def search_vagueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hit of ``київ``: words, matches and vagueness."""
    return reports.search_vagueness(tweet_rows(spark, tables_dir), PATTERN)


SEARCH_VAGUENESS_SQL = f"""
SELECT tweet_id, n_words, n_matches,
       CASE WHEN n_words > 0 THEN greatest(0.0, 1.0 - n_matches / n_words) END AS vagueness
FROM (SELECT tweet_id, CAST(len(regexp_extract_all(text, {_WORDS})) AS BIGINT) AS n_words,
             CAST(len(regexp_extract_all(text, '(?i)київ')) AS BIGINT) AS n_matches
      FROM tweet_rows WHERE {_REGEX_HIT})
"""


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit list, languages, top words and summary for the search ``київ``."""
    return reports.search_report(tweet_rows(spark, tables_dir), PATTERN)


def clean_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets per country, mapping locations through the alias list."""
    aliases = read_table(spark, tables_dir, "country_aliases")
    return places.clean_locations(tweet_rows(spark, tables_dir), aliases)


CLEAN_LOCATIONS_SQL = r"""
WITH located AS (
  SELECT location, count(*) AS n FROM tweet_rows WHERE location IS NOT NULL GROUP BY location),
worded AS (
  SELECT location, n, regexp_extract_all(lower(location), '[\p{L}\p{N}]+') AS words FROM located),
positions AS (
  SELECT location, n, words, unnest(range(len(words))) AS pos FROM worded),
phrases AS (
  SELECT location, 1 AS length, pos, words[pos + 1] AS phrase FROM positions
  UNION ALL
  SELECT location, 2 AS length, pos, words[pos + 1] || ' ' || words[pos + 2] AS phrase
  FROM positions WHERE pos + 1 < len(words)),
matched AS (
  SELECT p.location, p.length, p.pos, a.country,
         row_number() OVER (PARTITION BY p.location ORDER BY p.length DESC, p.pos DESC) AS rn
  FROM phrases p JOIN country_aliases a ON a.alias = p.phrase)
SELECT m.country, sum(l.n)::BIGINT AS frequency
FROM located l LEFT JOIN (SELECT * FROM matched WHERE rn = 1) m ON m.location = l.location
GROUP BY m.country
"""


def approx_distinct_authors_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per language."""
    return approx.approx_distinct_authors_per_language(tweet_rows(spark, tables_dir))


def approx_retweet_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of repost counts per language."""
    return approx.approx_retweet_quantiles(tweet_rows(spark, tables_dir))


def approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most used hashtags of the archive."""
    return approx.approx_top_hashtags(tweet_rows(spark, tables_dir))


def infer_missing_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A predicted language for every tweet stored without one."""
    return language_model.infer_missing_language(tweet_rows(spark, tables_dir))
