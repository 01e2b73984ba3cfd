"""Random picks: one row drawn uniformly from a filtered table.

A pick orders by a random key and keeps one row, which Spark plans as a
per-partition top-1 followed by a single merge, so the whole table is never
sorted.  Unseeded picks use ``rand()``; a seeded pick orders by an MD5 of the
seed and the row's identity, which gives the same row whatever the
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetlake.functions.intervals import in_interval
from tweetlake.operators.lookup import project_brief, project_detail


def _random_key(seed: int | None) -> Column:
    if seed is None:
        return F.rand()
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("tweet_id").cast("string"),
                             F.col("row_id").cast("string")))


def random_row(df: DataFrame, seed: int | None = None) -> DataFrame:
    """One row of ``df`` drawn uniformly (repeats counted separately); empty input gives no rows."""
    key = "__pick_key"
    picked = df.withColumn(key, _random_key(seed))
    order = [F.col(key)] + [F.col(f"`{c}`").asc_nulls_first() for c in df.columns]
    return picked.orderBy(*order).limit(1).drop(key)


def random_tweet(df: DataFrame, seed: int | None = None) -> DataFrame:
    """Brief result of one uniformly drawn row."""
    return project_brief(random_row(df.select("tweet_id", "row_id", "text", "username"), seed))


def random_by_language(df: DataFrame, language: str = "en", seed: int | None = None) -> DataFrame:
    """Detail result of one uniformly drawn row in a language."""
    candidates = df.where(F.col("language") == F.lit(language))
    return project_detail(random_row(_detail_source(candidates), seed))


def random_by_interval(df: DataFrame, start, end, seed: int | None = None) -> DataFrame:
    """Detail result of one uniformly drawn row created in a closed interval."""
    candidates = df.where(in_interval(F.col("created_at"), start, end))
    return project_detail(random_row(_detail_source(candidates), seed))


def random_language_tweet(df: DataFrame, start, end, language: str | None = None,
                          seed: int | None = None) -> DataFrame:
    """Draw a language, then a tweet of that language, both within a closed interval.

    Without a given language, one is drawn uniformly among the distinct
    non-null languages present in the interval, whatever their row counts.
    The drawn language is a one-row frame, so joining it back is a broadcast
    of a single row.
    """
    in_range = _detail_source(df.where(in_interval(F.col("created_at"), start, end)))
    if language is not None:
        chosen = in_range.where(F.col("language") == F.lit(language))
    else:
        langs = in_range.where(F.col("language").isNotNull()).select("language").distinct()
        if seed is None:
            key = F.rand()
        else:
            key = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("language")))
        drawn = langs.orderBy(key, F.col("language")).limit(1)
        chosen = in_range.join(F.broadcast(drawn), "language", "left_semi")
    return project_detail(random_row(chosen, seed))


def _detail_source(df: DataFrame) -> DataFrame:
    return df.select("tweet_id", "row_id", "user_id", "text", "created_at", "language")
