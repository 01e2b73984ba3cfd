"""How accounts behave: when and how steadily they post, and who mentions whom.

A busy account never has to fit into one task: its posts are compared hour by
hour, and only one row per hour and one per length of a gap meet for the whole
account.  Influence spreads along the distinct mentions in rounds; each round
moves only what arrived in the round before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tweetlake.functions.text import mentioned_handles
from tweetlake.session import cut_lineage

HOUR_MICROS = 3_600_000_000


def posting_rhythm(tweets: DataFrame, pause_hours: int = 6) -> DataFrame:
    """For every account ``user_id, n_posts, n_hours, median_gap, longest_run``; needs a UTC session.

    A post is a distinct user, tweet and creation time; rows that lack one are
    left out.  ``n_hours`` counts the hours of the day with a post.
    ``median_gap`` is the (lower) median of the seconds between successive
    posts, null for a single post.  ``longest_run`` is the longest time in
    seconds without a pause of ``pause_hours`` (at least one) or more.
    """
    posts = tweets.where("user_id IS NOT NULL AND tweet_id IS NOT NULL AND created_at IS NOT NULL")
    posts = posts.select("user_id", "tweet_id", "created_at").distinct()
    moments = cut_lineage(posts.groupBy("user_id", "created_at").agg(F.count(F.lit(1)).alias("n")).select(
        "user_id", F.date_trunc("hour", "created_at").alias("hour"), F.unix_micros("created_at").alias("at"), "n"))
    hours = cut_lineage(moments.groupBy("user_id", "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum("n").alias("n")))

    of_account = Window.partitionBy("user_id").orderBy("hour")
    spaced = hours.withColumn("gap", F.col("first") - F.lag("last").over(of_account))
    within = moments.withColumn("gap", F.col("at") - F.lag("at").over(Window.partitionBy("user_id", "hour").orderBy("at")))
    at_once = moments.where("n > 1").select("user_id", F.lit(0).cast("long").alias("gap"), (F.col("n") - 1).alias("n"))
    single = [df.where("gap IS NOT NULL").select("user_id", "gap", F.lit(1).cast("long").alias("n")) for df in (within, spaced)]
    gaps = single[0].unionByName(single[1]).unionByName(at_once).groupBy("user_id", "gap").agg(F.sum("n").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy("user_id").orderBy("gap"))
    total = F.sum("n").over(Window.partitionBy("user_id"))
    medians = gaps.withColumn("upper_half", 2 * up_to >= total).where("upper_half").groupBy("user_id").agg(
        (F.min("gap") / F.lit(1e6)).alias("median_gap"))

    starts = F.when(F.col("gap") >= pause_hours * HOUR_MICROS, 1).otherwise(0)
    runs = spaced.withColumn("run", F.sum(starts).over(of_account)).groupBy("user_id", "run").agg(
        (F.max("last") - F.min("first")).alias("length"), F.sum("n").alias("n"), F.collect_set(F.hour("hour")).alias("hours"))
    accounts = runs.groupBy("user_id").agg(
        F.sum("n").alias("n_posts"), F.size(F.array_distinct(F.flatten(F.collect_set("hours")))).cast("long").alias("n_hours"),
        (F.max("length") / F.lit(1e6)).alias("longest_run"))
    return accounts.join(medians, "user_id", "left").select("user_id", "n_posts", "n_hours", "median_gap", "longest_run")


def mention_links(tweets: DataFrame) -> DataFrame:
    """Distinct ``(source, target)``: the first account's texts mention the second, another one."""
    mentions = tweets.select(F.col("username").alias("source"), F.explode(F.array_distinct(mentioned_handles(F.col("text")))).alias("target"))
    return mentions.where("source != target").distinct()


def influential_accounts(tweets: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """PageRank of the mention network: ``username, n_mentioned_by, score`` for everyone who posts or is mentioned.

    Scores sum to 1, and each is within the share ``tolerance`` of the exact one.

    Every account starts with weight 1 and passes ``damping`` of what reaches
    it on to those it mentions, in equal parts.  The score is an account's sum
    over all rounds, scaled to 1 in total; this also spreads the weight of
    accounts that mention nobody evenly, as PageRank asks.  No arrival can
    grow faster in later rounds than the fastest grew in this one, which
    bounds what is still to come and says when to stop.
    """
    links = cut_lineage(mention_links(tweets))
    shares = links.groupBy("source").agg((damping / F.count(F.lit(1))).alias("share"))
    links = cut_lineage(links.join(shares, "source"))
    names = tweets.select("username").unionByName(
        tweets.select(F.explode(mentioned_handles(F.col("text"))).alias("username"))).where("username IS NOT NULL").distinct()
    one = F.lit(1.0)
    arrived = cut_lineage(names.select("username", one.alias("weight"), one.alias("total"), one.alias("growth")))
    rounds = arrived
    while True:
        sent = arrived.select(F.col("username").alias("source"), "weight").join(links, "source")
        reached = sent.groupBy(F.col("target").alias("username")).agg(F.sum(F.col("weight") * F.col("share")).alias("new"))
        # Whom a chain of mentions reaches now, a shorter one reached before.
        arrived = cut_lineage(reached.join(arrived, "username").select(
            "username", F.col("new").alias("weight"), (F.col("total") + F.col("new")).alias("total"), (F.col("new") / F.col("weight")).alias("growth")))
        rounds = rounds.unionByName(arrived)
        last = arrived.agg(F.max("growth").alias("growth"), F.max(F.col("weight") / F.col("total")).alias("part"), F.sum("weight").alias("sum")).first()
        if last["growth"] is None or last["sum"] * damping / (1 - damping) <= tolerance:
            break
        if last["growth"] < 1 and last["part"] * last["growth"] / (1 - last["growth"]) <= tolerance:
            break
    totals = cut_lineage(rounds.groupBy("username").agg(F.max("total").alias("total")))
    everything = totals.agg(F.sum("total")).first()[0] or 1.0
    counts = links.groupBy(F.col("target").alias("username")).agg(F.count(F.lit(1)).alias("n"))
    return totals.join(counts, "username", "left").select(
        "username", F.coalesce("n", F.lit(0).cast("long")).alias("n_mentioned_by"), (F.col("total") / everything).alias("score"))
