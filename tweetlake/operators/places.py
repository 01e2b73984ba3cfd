"""Mapping free-text author locations to countries through an alias list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlake.functions.text import lower_words
from tweetlake.session import bounded_broadcast


def location_phrases(locations: DataFrame) -> DataFrame:
    """``(location, length, pos, phrase)``: each one- and two-word run of the lower-cased location."""
    w = lower_words(F.col("location"))
    with_words = locations.select("location", w.alias("w"))
    n = F.size("w")
    unigrams = F.transform("w", lambda x, i: F.struct(F.lit(1).alias("length"), i.alias("pos"),
                                                      x.alias("phrase")))
    bigrams = F.transform(
        F.slice("w", 1, F.greatest(n - 1, F.lit(0))),
        lambda x, i: F.struct(F.lit(2).alias("length"), i.alias("pos"),
                              F.concat(x, F.lit(" "), F.col("w")[i + 1]).alias("phrase")),
    )
    exploded = with_words.select("location", F.explode(F.concat(unigrams, bigrams)).alias("p"))
    return exploded.select("location", "p.length", "p.pos", "p.phrase")


def location_countries(locations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every column of ``locations`` plus ``country``: the longest matching phrase, then the rightmost.

    Locations without any matching phrase (or without words) get a null country.
    """
    keys = bounded_broadcast(aliases.select(F.col("alias").alias("phrase"), "country"))
    w = lower_words(F.col("location"))
    n = F.size(w)
    unigrams = F.transform(w, lambda x, i: F.struct(F.lit(1).alias("length"), i.alias("pos"),
                                                    x.alias("phrase")))
    bigrams = F.transform(
        F.slice(w, 1, F.greatest(n - 1, F.lit(0))),
        lambda x, i: F.struct(F.lit(2).alias("length"), i.alias("pos"),
                              F.concat(x, F.lit(" "), w[i + 1]).alias("phrase")),
    )
    cols = locations.columns
    phrases = locations.select(*cols, F.explode_outer(F.concat(unigrams, bigrams)).alias("p"))
    matched = phrases.select(*cols, "p.length", "p.pos", "p.phrase").join(keys, "phrase", "left")
    rank = F.struct(F.col("country").isNotNull().alias("hit"), "length", "pos", "country")
    best = matched.groupBy(*cols).agg(F.max(rank).alias("b"))
    return best.select(*cols, F.when(F.col("b.hit"), F.col("b.country")).alias("country"))


def clean_locations(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Tweets per country: each non-null location mapped by the alias list; unmatched go to null.

    Locations are counted first, so word splitting and alias matching run
    once per distinct location rather than once per tweet; the per-location
    choice reuses the partitioning of that count, and frequencies sum to the
    number of rows with a location.
    """
    counts = df.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("n")
    )
    mapped = location_countries(counts, aliases)
    return mapped.groupBy("country").agg(F.sum("n").cast("bigint").alias("frequency"))
