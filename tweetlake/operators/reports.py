"""Frequency reports and search metadata.

Every report is one partial aggregation per task, one shuffle of the partial
counts and one final aggregation, so a key that holds a third of all rows
(one language, one account) costs a single counter per task, not a hot
partition.  Counts are ``COUNT(key)``: a null key forms its own group with
frequency 0, and repeated rows each count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlake.functions.hashtags import parse_hashtags
from tweetlake.functions.intervals import in_interval
from tweetlake.functions.text import count_matches, lower_words, words
from tweetlake.operators.lookup import DETAIL_LIMIT, limit_rows, project_detail, regex_hits
from tweetlake.session import cut_lineage


def key_frequency(df: DataFrame, key: str) -> DataFrame:
    """``key, COUNT(key) AS frequency`` over all rows of ``df``."""
    return df.groupBy(key).agg(F.count(F.col(key)).alias("frequency"))


def language_frequency(df: DataFrame, start, end) -> DataFrame:
    """Tweets per language among rows created in ``[start, end]``."""
    in_range = df.where(in_interval(F.col("created_at"), start, end))
    return key_frequency(in_range, "language")


def location_frequency(df: DataFrame, start, end) -> DataFrame:
    """Tweets per raw author location among rows created in ``[start, end]``."""
    in_range = df.where(in_interval(F.col("created_at"), start, end))
    return key_frequency(in_range, "location")


def daily_language_frequency(df: DataFrame) -> DataFrame:
    """Language counts per UTC calendar day of creation; rows without a time are left out."""
    dated = df.where(F.col("created_at").isNotNull()).select(
        F.to_date("created_at").alias("day"), "language"
    )
    return dated.groupBy("day", "language").agg(F.count("language").alias("frequency"))


def hashtag_frequency(df: DataFrame, start=None, end=None) -> DataFrame:
    """Tag uses among rows created in ``[start, end]`` (all rows when no interval is given)."""
    if start is not None or end is not None:
        df = df.where(in_interval(F.col("created_at"), start, end))
    tags = df.select(F.explode(parse_hashtags(F.col("hashtags"))).alias("e")).select(
        F.col("e.text").alias("tag")
    )
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("frequency"))


def search_languages(df: DataFrame, pattern: str) -> DataFrame:
    """Languages among the hits of a regex search, with ``COUNT(language)`` per language."""
    return key_frequency(regex_hits(df, pattern).select("language"), "language")


def search_word_frequency(df: DataFrame, pattern: str, top: int | None = None) -> DataFrame:
    """Occurrences of each lower-cased word over all texts matching ``pattern``.

    Words are maximal runs of Unicode letters and digits.  ``top`` keeps the
    most frequent words (ties by word); by default every word is returned.
    """
    hits = regex_hits(df, pattern).select(F.explode(lower_words(F.col("text"))).alias("word"))
    freq = hits.groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))
    if top is not None:
        freq = freq.orderBy(F.col("frequency").desc(), F.col("word")).limit(int(top))
    return freq


def search_vagueness(df: DataFrame, pattern: str) -> DataFrame:
    """Per hit: words in the text, matches of the pattern, and how little of the text they make.

    ``vagueness = max(0, 1 - n_matches / n_words)``: 0 when the text is
    essentially the search term, close to 1 when it is many other words;
    null when the text has no words.
    """
    hits = regex_hits(df, pattern)
    n_words = F.size(words(F.col("text"))).cast("bigint")
    n_matches = count_matches(F.col("text"), pattern).cast("bigint")
    return hits.select(
        "tweet_id", n_words.alias("n_words"), n_matches.alias("n_matches"),
        _vagueness(F.col("text"), pattern).alias("vagueness"),
    )


def _vagueness(text, pattern: str):
    n_words = F.size(words(text))
    n_matches = count_matches(text, pattern)
    return F.when(
        n_words > 0, F.greatest(F.lit(0.0), F.lit(1.0) - n_matches / n_words)
    ).cast("double")


def search_report(df: DataFrame, pattern: str, limit: int | None = None,
                  top_words: int | None = None) -> DataFrame:
    """One response for a search: hit list, languages, top words and per-hit vagueness.

    The hits are found in one scan and checkpointed to the shared folder;
    every section is then computed from that (usually small) set.  The
    response is a long table with a ``section`` column, so no part of it is
    gathered into a single row or task:

    * ``hit``: the detail results, with their vagueness (the first ``limit`` if given);
    * ``language``: every language among all hits with its count;
    * ``word``: every word over all hits with its count (the ``top_words`` most frequent if given);
    * ``summary``: the number of hits and their mean vagueness.
    """
    hits = cut_lineage(regex_hits(df, pattern).select(
        "tweet_id", "row_id", "user_id", "text", "created_at", "language"))
    listed = project_detail(hits)
    if limit is not None:
        listed = limit_rows(listed, limit, default=DETAIL_LIMIT)
    hit_rows = listed.select(
        F.lit("hit").alias("section"), F.col("tweet_id"), F.col("user_id"), F.col("text"),
        F.col("posted_time"), F.col("language"), F.lit(None).cast("string").alias("word"),
        F.lit(None).cast("bigint").alias("frequency"),
        _vagueness(F.col("text"), pattern).alias("vagueness"),
    )
    lang_rows = key_frequency(hits.select("language"), "language").select(
        F.lit("language").alias("section"), F.lit(None).cast("bigint").alias("tweet_id"),
        F.lit(None).cast("bigint").alias("user_id"), F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("string").alias("posted_time"), F.col("language"),
        F.lit(None).cast("string").alias("word"), F.col("frequency"),
        F.lit(None).cast("double").alias("vagueness"),
    )
    words_found = hits.select(F.explode(lower_words(F.col("text"))).alias("word"))
    top = words_found.groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))
    if top_words is not None:
        top = top.orderBy(F.col("frequency").desc(), F.col("word")).limit(int(top_words))
    word_rows = top.select(
        F.lit("word").alias("section"), F.lit(None).cast("bigint").alias("tweet_id"),
        F.lit(None).cast("bigint").alias("user_id"), F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("string").alias("posted_time"), F.lit(None).cast("string").alias("language"),
        F.col("word"), F.col("frequency"), F.lit(None).cast("double").alias("vagueness"),
    )
    summary = hits.agg(F.count(F.lit(1)).alias("frequency"),
                       F.avg(_vagueness(F.col("text"), pattern)).alias("vagueness"))
    summary_rows = summary.select(
        F.lit("summary").alias("section"), F.lit(None).cast("bigint").alias("tweet_id"),
        F.lit(None).cast("bigint").alias("user_id"), F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("string").alias("posted_time"), F.lit(None).cast("string").alias("language"),
        F.lit(None).cast("string").alias("word"), F.col("frequency"), F.col("vagueness"),
    )
    return hit_rows.unionByName(lang_rows).unionByName(word_rows).unionByName(summary_rows)


def ambiguous_usernames(users: DataFrame) -> DataFrame:
    """Usernames held by at least two distinct account ids, with the number of ids."""
    pairs = users.where(F.col("username").isNotNull() & F.col("user_id").isNotNull()).select(
        "username", "user_id"
    ).distinct()
    counted = pairs.groupBy("username").agg(F.count(F.lit(1)).alias("n_ids"))
    return counted.where(F.col("n_ids") >= 2)


def username_history(df: DataFrame) -> DataFrame:
    """Per (user_id, username) seen in the tweets: first and last creation time and row count."""
    pairs = df.where(F.col("user_id").isNotNull() & F.col("username").isNotNull())
    return pairs.groupBy("user_id", "username").agg(
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_rows"),
    )
