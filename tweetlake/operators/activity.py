"""What happens in the archive over time: activity by day, trending and related hashtags, spreading tweets, copied texts.

Every report first reduces the stored rows to distinct facts (a tweet used a
tag on a day, say), so tweets captured or appended several times count once.
Aggregations combine in every task before a shuffle, and the rankings keep a
day's or tag's first rows in every task before they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetlake.functions.hashtags import tag_texts
from tweetlake.functions.text import lower_words
from tweetlake.operators.places import location_countries
from tweetlake.session import bounded_broadcast, cut_lineage


def _first_rows(df: DataFrame, key: str, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of every ``key`` with their ``position`` from 1."""
    ranked = df.withColumn("position", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.where(F.col("position") <= n)


def with_country(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """``df`` with the ``country`` of its ``location``; null when no alias matches.

    Words are split once for each distinct location.
    """
    known = location_countries(df.select("location").where("location IS NOT NULL").distinct(), aliases)
    known = cut_lineage(known.where("country IS NOT NULL"))
    return df.join(bounded_broadcast(known), "location", "left")


def activity_summary(tweets: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct tweets and authors by day, language and country, with all subtotals.

    ``all_days``, ``all_languages`` and ``all_countries`` mark the dimensions
    that a row totals over.  Tweets without a creation time are left out.
    """
    dated = tweets.where("created_at IS NOT NULL")
    facts = with_country(dated.select("tweet_id", "user_id", F.to_date("created_at").alias("day"), "language", "location"), aliases)
    # Captured again, a tweet repeats its facts; they go before every subtotal multiplies them.
    facts = facts.select("day", "language", "country", "tweet_id", "user_id").distinct()
    totals = {"day": "all_days", "language": "all_languages", "country": "all_countries"}
    return facts.cube(*totals).agg(
        *[(F.grouping(c) == 1).alias(name) for c, name in totals.items()],
        F.countDistinct("tweet_id").alias("n_tweets"), F.countDistinct("user_id").alias("n_authors"),
    )


def trending_hashtags(tweets: DataFrame, days: int = 7, top: int = 10) -> DataFrame:
    """For every day the tags whose use rises most over the ``days`` before.

    A tag's rise is ``days`` times its uses on the day less those of the days
    before; days without any count 0.  Returns ``day, position, tag, uses,
    prior_uses`` for rises above 0; ties take the smaller tag.
    """
    dated = tweets.where("created_at IS NOT NULL").select(
        F.to_date("created_at").alias("day"), "tweet_id", F.explode(F.array_distinct(tag_texts(F.col("hashtags")))).alias("tag"))
    uses = dated.distinct().groupBy("day", "tag").agg(F.count("tweet_id").alias("uses"))
    before = Window.partitionBy("tag").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    counted = uses.withColumn("prior_uses", F.coalesce(F.sum("uses").over(before), F.lit(0)))
    rising = counted.withColumn("rise", days * F.col("uses") - F.col("prior_uses")).where("rise > 0")
    return _first_rows(rising, "day", [F.desc("rise"), F.asc("tag")], top).select("day", "position", "tag", "uses", "prior_uses")


def related_hashtags(tweets: DataFrame, top: int = 10) -> DataFrame:
    """For every tag the tags used together with it more often than chance.

    The score of two tags is ``n_both * ln(n_both * N / (n(a) * n(b)))``, with
    the numbers of tweets that have both, any tag, and each.  Returns ``tag,
    position, related, n_both, score`` for scores above 0; ties take the
    smaller related tag.
    """
    uses = cut_lineage(tweets.where("tweet_id IS NOT NULL").select(
        "tweet_id", F.explode(F.array_distinct(tag_texts(F.col("hashtags")))).alias("tag")).distinct())
    n_tweets = uses.select("tweet_id").distinct().count()
    counts = cut_lineage(uses.groupBy("tag").agg(F.count(F.lit(1)).alias("n")))
    other = uses.withColumnRenamed("tag", "related")
    both = (uses.join(other, "tweet_id").where(F.col("tag") < F.col("related"))
            .groupBy("tag", "related").agg(F.count(F.lit(1)).alias("n_both")))
    sizes = bounded_broadcast(counts)
    scored = (both.join(sizes, "tag").join(sizes.select(F.col("tag").alias("related"), F.col("n").alias("m")), "related")
              .withColumn("score", F.round(F.col("n_both") * F.log(F.col("n_both") * F.lit(float(n_tweets)) / (F.col("n") * F.col("m"))), 6))
              .where("score > 0"))
    ways = scored.select(F.explode(F.array(F.struct("tag", "related"), F.struct(F.col("related").alias("tag"), F.col("tag").alias("related"))))
                         .alias("pair"), "n_both", "score").select("pair.*", "n_both", "score")
    return _first_rows(ways, "tag", [F.desc("score"), F.asc("related")], top).select("tag", "position", "related", "n_both", "score")


def top_tweets(tweets: DataFrame, top: int = 10) -> DataFrame:
    """The most reposted tweets of every day: ``day, position, tweet_id, retweet_count, text, username``.

    A tweet counts on the day of its earliest creation time with its largest
    count; ties take the smaller id.  Text and username come from its latest
    capture and are read for the listed tweets alone.
    """
    counted = tweets.groupBy("tweet_id").agg(F.to_date(F.min("created_at")).alias("day"), F.max("retweet_count").alias("retweet_count"))
    listed = cut_lineage(_first_rows(counted.where("tweet_id IS NOT NULL AND day IS NOT NULL AND retweet_count IS NOT NULL"),
                                     "day", [F.desc("retweet_count"), F.asc("tweet_id")], top))
    ids = bounded_broadcast(listed.select("tweet_id"))
    latest = tweets.join(ids, "tweet_id").groupBy("tweet_id").agg(F.max(F.struct("extracted_at", "text", "username")).alias("latest"))
    return latest.join(listed, "tweet_id").select("day", "position", "tweet_id", "retweet_count", "latest.text", "latest.username")


def engagement_growth(tweets: DataFrame) -> DataFrame:
    """Growth of reposts and likes between successive captures of a tweet.

    A capture's counts are the largest among its rows.  Returns ``tweet_id,
    extracted_at, previous_at, retweets_gained, favourites_gained,
    retweets_per_hour`` for every capture but a tweet's first.
    """
    captures = tweets.where("tweet_id IS NOT NULL AND extracted_at IS NOT NULL").groupBy("tweet_id", "extracted_at").agg(
        F.max("retweet_count").alias("retweets"), F.max("favourite_count").alias("favourites"))
    before = Window.partitionBy("tweet_id").orderBy("extracted_at")
    gained = lambda c: F.col(c) - F.lag(c).over(before)
    grown = captures.select("tweet_id", "extracted_at", F.lag("extracted_at").over(before).alias("previous_at"),
                            gained("retweets").alias("retweets_gained"), gained("favourites").alias("favourites_gained"))
    hours = (F.unix_micros("extracted_at") - F.unix_micros("previous_at")) / F.lit(3.6e9)
    return grown.where("previous_at IS NOT NULL").withColumn("retweets_per_hour", F.col("retweets_gained") / hours)


def copied_texts(tweets: DataFrame) -> DataFrame:
    """Texts that several accounts post alike, but for case, punctuation and white space, and who was first.

    Returns ``words, n_accounts, n_tweets, first_at, first_user_id``; the
    last two are null where no row has a creation time.
    """
    rows = tweets.where("user_id IS NOT NULL AND text IS NOT NULL").select(
        "user_id", "tweet_id", "created_at", F.array_join(lower_words(F.col("text")), " ").alias("words")).where("words != ''")
    posts = rows.groupBy("words", "user_id", "tweet_id").agg(F.min("created_at").alias("created_at"))
    first = F.min(F.when(F.col("created_at").isNotNull(), F.struct("created_at", "user_id")))
    found = posts.groupBy("words").agg(F.countDistinct("user_id").alias("n_accounts"), F.countDistinct("tweet_id").alias("n_tweets"),
                                       first.alias("first"))
    return found.where("n_accounts > 1").select("words", "n_accounts", "n_tweets", F.col("first.created_at").alias("first_at"),
                                                F.col("first.user_id").alias("first_user_id"))
