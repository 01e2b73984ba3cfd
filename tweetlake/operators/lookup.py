"""Lookups behind the read API: filters, result projections and limits.

Every function adds Filter, Project and Limit nodes to a lazy plan; Catalyst
pushes equality, range and simple LIKE predicates into the Parquet scan and
prunes the unread columns.  A limited result is a top-k over the output
columns, so no full sort runs however large the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetlake.functions.hashtags import tag_texts
from tweetlake.functions.intervals import in_interval
from tweetlake.functions.text import contains_like, matches_regex
from tweetlake.schemas import DETAIL_TIME_FORMAT, TWEET_NAMES
from tweetlake.session import bounded_broadcast

DEFAULT_LIMIT = 1000
DETAIL_LIMIT = 3


def project_brief(df: DataFrame) -> DataFrame:
    """The API's brief result ``(id, text, user)``; values unchanged."""
    return df.select(
        F.col("tweet_id").alias("id"), F.col("text"), F.col("username").alias("user")
    )


def posted_time(c: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss``, fractions dropped, null kept; needs a UTC session."""
    return F.date_format(c, DETAIL_TIME_FORMAT)


def project_detail(df: DataFrame) -> DataFrame:
    """The prototypes' detail result ``(tweet_id, user_id, text, posted_time, language)``."""
    return df.select(
        "tweet_id", "user_id", "text", posted_time(F.col("created_at")).alias("posted_time"),
        "language",
    )


def effective_limit(limit: int | None, default: int = DEFAULT_LIMIT) -> int:
    """A missing limit becomes the operator's default, a negative one 1000; 0 stays 0."""
    if limit is None:
        return default
    return DEFAULT_LIMIT if limit < 0 else int(limit)


def limit_rows(df: DataFrame, limit: int | None, default: int = DEFAULT_LIMIT,
               ordered: bool = True) -> DataFrame:
    """Keep the first ``limit`` rows ordered by the output columns, ascending, nulls first.

    Ordering makes results repeatable; Spark plans it as a per-partition
    top-k (TakeOrderedAndProject).  ``ordered=False`` keeps any rows.
    """
    n = effective_limit(limit, default)
    if ordered:
        df = df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in df.columns])
    return df.limit(n)


def by_interval(df: DataFrame, start, end) -> DataFrame:
    """Rows created in the closed interval ``[start, end]``; null times never match."""
    return df.where(in_interval(F.col("created_at"), start, end))


def by_language(df: DataFrame, language: str, limit: int | None = None) -> DataFrame:
    """Brief results of tweets in one language (exact, case-sensitive)."""
    return limit_rows(project_brief(df.where(F.col("language") == F.lit(language))), limit)


def by_language_interval(df: DataFrame, language: str, start, end,
                         limit: int | None = None) -> DataFrame:
    """Brief results of tweets in one language created in a closed interval."""
    hits = df.where((F.col("language") == F.lit(language))
                    & in_interval(F.col("created_at"), start, end))
    return limit_rows(project_brief(hits), limit)


def by_username(df: DataFrame, username: str, limit: int | None = None) -> DataFrame:
    """Brief results of tweets posted under one exact username."""
    return limit_rows(project_brief(df.where(F.col("username") == F.lit(username))), limit)


def by_username_detail(df: DataFrame, username: str, limit: int | None = None) -> DataFrame:
    """Detail results of tweets posted under one exact username; default limit 3."""
    hits = df.where(F.col("username") == F.lit(username))
    return limit_rows(project_detail(hits), limit, default=DETAIL_LIMIT)


def by_location(df: DataFrame, term: str, limit: int | None = None) -> DataFrame:
    """Brief results of tweets whose author location is LIKE ``%term%``."""
    return limit_rows(project_brief(df.where(contains_like(F.col("location"), term))), limit)


def search_like(df: DataFrame, term: str, limit: int | None = None) -> DataFrame:
    """Brief results of tweets whose username or text is LIKE ``%term%``; one row per match."""
    hit = contains_like(F.col("username"), term) | contains_like(F.col("text"), term)
    return limit_rows(project_brief(df.where(hit)), limit)


def regex_hits(df: DataFrame, pattern: str) -> DataFrame:
    """Rows whose text contains a match of ``pattern``, case folded over all of Unicode."""
    return df.where(matches_regex(F.col("text"), pattern))


def search_regex(df: DataFrame, pattern: str, limit: int | None = None) -> DataFrame:
    """Detail results of a case-insensitive regex search over the text; default limit 3."""
    return limit_rows(project_detail(regex_hits(df, pattern)), limit, default=DETAIL_LIMIT)


def by_location_interval(df: DataFrame, term: str, start, end,
                         limit: int | None = None) -> DataFrame:
    """Detail results for a location pattern and a closed creation interval, in one filter."""
    hits = df.where(contains_like(F.col("location"), term)
                    & in_interval(F.col("created_at"), start, end))
    return limit_rows(project_detail(hits), limit)


def split_tweets(df: DataFrame) -> DataFrame:
    """The 11 tweet columns of every wide-table row, repeats kept."""
    return df.select(*TWEET_NAMES)


def user_lookup(users: DataFrame, ids) -> DataFrame:
    """Every stored snapshot of the given user ids; a repeated id does not repeat rows.

    ``ids`` is a list of ids or a frame with a ``user_id`` column (semi-joined).
    """
    if isinstance(ids, DataFrame):
        return users.join(ids.select("user_id"), "user_id", "left_semi").select(*users.columns)
    wanted = sorted({int(i) for i in ids})
    return users.where(F.col("user_id").isin(wanted))


def user_timeline(users: DataFrame, tweets: DataFrame, username: str,
                  limit: int | None = None) -> DataFrame:
    """Tweets of every account that has held ``username``, under any name it posted with.

    The account ids come from the users table; the semi-join keeps each tweet
    row once however many snapshots an id has, and the few ids are broadcast,
    so tweets are not shuffled.  Hashtags become the list of tag texts (null
    when the stored text does not parse).
    """
    ids = users.where(F.col("username") == F.lit(username)).select("user_id").distinct()
    rows = tweets.join(bounded_broadcast(ids), "user_id", "left_semi")
    out = rows.select(
        "tweet_id", "user_id", "username", "text",
        tag_texts(F.col("hashtags")).alias("hashtags"), "created_at",
    )
    return limit_rows(out, limit)
