"""Account identity: groups of ids linked by shared usernames.

Ids and usernames form a bipartite graph; a group is a connected component.
Components are found by min-label propagation with pointer jumping, each
round a pair of joins and aggregations over the distinct edges.  A username
that very many ids share would bring all its edges into one task of a join;
such names are few, so their labels are sent to the edges instead.  Rounds run
until no label changes; each round's labels are checkpointed to the shared
folder so the lineage stays one round long and a lost executor recomputes a
single round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlake.session import cut_lineage

#: A username with more edges than this and more than ``HUB_SHARE`` of all is a hub; there are at most 1 / HUB_SHARE.
HUB_EDGES, HUB_SHARE = 200, 1e-5


def username_edges(*frames: DataFrame) -> DataFrame:
    """Distinct ``(user_id, username)`` pairs, both non-null, from every frame."""
    edges = None
    for df in frames:
        part = df.where(F.col("user_id").isNotNull() & F.col("username").isNotNull()).select(
            "user_id", "username"
        )
        edges = part if edges is None else edges.unionByName(part)
    return edges.distinct()


def connected_ids(edges: DataFrame) -> DataFrame:
    """``(user_id, label)``: label is the smallest id connected to ``user_id`` through shared usernames."""
    edges = cut_lineage(edges)
    least = max(HUB_EDGES, edges.count() * HUB_SHARE)
    hubs = cut_lineage(edges.groupBy("username").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > least).select("username"))
    at_hubs, others = edges, edges
    if has_hubs := hubs.limit(1).count() > 0:
        at_hubs = cut_lineage(edges.join(F.broadcast(hubs), "username", "left_semi"))
        others = cut_lineage(edges.join(F.broadcast(hubs), "username", "left_anti"))
    labels = cut_lineage(edges.select("user_id").distinct().withColumn("label", F.col("user_id")))
    while True:
        per_name = edges.join(labels, "user_id").groupBy("username").agg(F.min("label").alias("m"))
        reached = others.join(per_name, "username").select("user_id", "m")
        if has_hubs:
            of_hubs = per_name.join(F.broadcast(hubs), "username", "left_semi")
            reached = reached.unionByName(at_hubs.join(F.broadcast(of_hubs), "username").select("user_id", "m"))
        spread = reached.groupBy("user_id").agg(F.min("m").alias("m"))
        # Pointer jumping: adopt the label of the id one's label points to.
        hop = spread.alias("a").join(
            spread.select(F.col("user_id").alias("via"), F.col("m").alias("m2")),
            F.col("a.m") == F.col("via"), "left",
        )
        new = hop.select(
            F.col("user_id"), F.least(F.col("m"), F.coalesce(F.col("m2"), F.col("m"))).alias("label")
        )
        new = cut_lineage(new)
        changed = (
            new.alias("n").join(labels.alias("o"), "user_id")
            .where(F.col("n.label") != F.col("o.label")).limit(1).count()
        )
        labels = new
        if changed == 0:
            return labels


def username_identity_groups(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """One row per account id: ``group_id`` (smallest id in its group) and ``group_size``."""
    labels = connected_ids(username_edges(tweets, users))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        "user_id", F.col("label").alias("group_id"), "group_size"
    )
