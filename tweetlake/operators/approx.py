"""One-pass approximate aggregates: distinct authors, repost quantiles, top hashtags.

These trade exactness for bounded per-group state: HyperLogLog++ sketches
for distinct counts and Greenwald-Khanna summaries for quantiles, both
merged across tasks like any partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlake.functions.hashtags import parse_hashtags

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summaries answer within 1/ACCURACY of n in rank.
QUANTILE_ACCURACY = 10_000


def approx_distinct_authors_per_language(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null authors per language value (null language is its own group)."""
    return df.groupBy("language").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("authors")
    )


def approx_retweet_quantiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of repost counts per non-null language."""
    values = df.where(F.col("language").isNotNull() & F.col("retweet_count").isNotNull())
    q = F.percentile_approx("retweet_count", [0.5, 0.9, 0.99], accuracy)
    return values.groupBy("language").agg(q.alias("q")).select(
        "language", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_hashtags(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used hashtags over the whole archive with their counts.

    Counts are exact: a partial count per task and one shuffle of the partial
    counts, which is within any heavy-hitter error bound; the top-k is then a
    per-partition top-k merge, ties broken by tag.
    """
    tags = df.select(F.explode(parse_hashtags(F.col("hashtags"))).alias("e")).select(
        F.col("e.text").alias("tag")
    )
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("frequency"))
    return counts.orderBy(F.col("frequency").desc(), F.col("tag").asc_nulls_first()).limit(int(k))
