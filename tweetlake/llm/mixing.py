"""Mix sources to target weights with DataFrame operations alone.

Every document gets a hash-random key.  Within a source, documents are
ordered by that key; a source contributes whole passes ("epochs") over its
documents while its budget allows, and then the documents before the key at
which the rest of the budget is spent.  That key is found with distributed
prefix sums: first over key ranges, then over the documents of the one range
per source in which the budget runs out, so no task ever sorts a whole source.

The decisions are one small row per source, which joins back to any scan of
the documents without shuffling their texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetlake.llm.text import WORD
from tweetlake.session import bounded_broadcast, cut_lineage

#: Documents that one key range holds on average.
RANGE_ROWS = 20_000


def _size(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text))


def source_targets(totals: DataFrame, share: float, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Words to take from each source.

    ``totals`` has one row per ``source`` with its ``source_size``.  Sources
    in code-point order, null last, weigh ``weights`` in turn and divide
    ``share`` times all words.  A target stops at ``max_epochs`` times its
    source's size; the excess is shared again by weight until no target is
    above its limit.  Adds ``target`` (double).
    """
    weigh = F.array(*[F.lit(float(w)) for w in weights])
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limit = F.col("source_size") * F.lit(float(max_epochs))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    # Sources reach their limits in order of limit per weight, so one pass settles which do.
    return (
        totals.withColumn("weight", F.get(weigh, (rank % len(weights)).cast("int")))
        .withColumn("limit", limit)
        .withColumn("pool", F.sum("source_size").over(everywhere) * F.lit(float(share)))
        .withColumn("full_before", F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("full", F.col("limit") * F.col("weight_left") <= F.col("weight") * (F.col("pool") - F.col("full_before")))
        .withColumn("pool_left", F.col("pool") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everywhere))
        .withColumn("open_weight", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everywhere))
        .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * F.col("pool_left") / F.col("open_weight")))
        .select("source", "source_size", "target")
    )


def source_cuts(keyed: DataFrame, share: float, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """What each source gives: ``epochs`` whole passes, then every document whose key is below ``cut_key``.

    ``keyed`` has ``source, size, key``.  The documents at ``cut_key`` itself
    (one, unless rows repeat) give ``cut_words`` each, which spends the budget
    exactly.  ``cut_key`` is null where whole passes meet the target.
    """
    n_ranges = max(1, keyed.count() // RANGE_ROWS)
    # Keys are uniform over 64 bits, so equal spans of them are ranges of nearly equal size.
    key_range = F.floor((F.col("key").cast("double") / F.lit(2.0**64) + F.lit(0.5)) * F.lit(float(n_ranges)))
    ranged = keyed.withColumn("key_range", key_range)
    range_sums = cut_lineage(ranged.groupBy("source", "key_range").agg(F.sum("size").alias("range_size")))
    totals = range_sums.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = cut_lineage(
        source_targets(totals, share, weights, max_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", (F.round("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    )
    so_far = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, 0)
    where_it_ends = (
        range_sums.withColumn("before", F.sum("range_size").over(so_far) - F.col("range_size")).alias("r")
        .join(bounded_broadcast(targets).alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("range_size")))
        .select("r.source", "key_range", (F.col("rest") - F.col("before")).alias("left"))
    )
    by_key = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        ranged.alias("d")
        .join(bounded_broadcast(where_it_ends).alias("e"),
              F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.key_range") == F.col("e.key_range")))
        .groupBy("d.source", "key", "left").agg(F.sum("size").alias("key_size"), F.count(F.lit(1)).alias("rows"))
        .withColumn("before", F.sum("key_size").over(by_key) - F.col("key_size"))
        .where((F.col("before") < F.col("left")) & (F.col("left") <= F.col("before") + F.col("key_size")))
        .select("source", F.col("key").alias("cut_key"),
                F.floor((F.col("left") - F.col("before")) / F.col("rows")).alias("cut_words"))
    )
    return cut_lineage(
        targets.alias("t").join(last.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left")
        .select("t.source", "source_size", "target", "epochs", "cut_key", "cut_words")
    )


def mix_sources(
    documents: DataFrame, share: float = 1.5, weights: Sequence[float] = (3, 1, 2), max_epochs: int = 2
) -> DataFrame:
    """How many words a mix takes from each document.

    Reads ``doc_id, text, source``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``size`` (its words; 0 for a null text),
    ``source_size`` and ``target`` (of its source, see ``source_targets``) and
    ``taken``: words the mix takes of it, repeats counted.  Each source's sum
    of ``taken`` is its target rounded to a word; only copies of one row that
    meet the cut together may leave it a few words short.  Documents without
    a source form a source of their own, and an empty table gives no rows.
    The choice depends on ids and texts only, so reruns agree.
    """
    keyed = cut_lineage(documents.select(
        "doc_id", "source", _size("text").alias("size"), _key("doc_id", "text").alias("key")))
    cuts = bounded_broadcast(source_cuts(keyed, share, weights, max_epochs))
    size, key = F.col("size"), F.col("key")
    last_pass = (
        F.when(key < F.col("cut_key"), size).when(key == F.col("cut_key"), F.col("cut_words")).otherwise(0)
    )
    return (
        keyed.alias("d").join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
        .select("doc_id", "size", "source_size", "target", (F.col("epochs") * size + last_pass).cast("long").alias("taken"))
    )


def mixed_documents(
    documents: DataFrame, share: float = 1.5, weights: Sequence[float] = (3, 1, 2), max_epochs: int = 2
) -> DataFrame:
    """The mix itself: every document as often as it is taken, all its columns unchanged.

    Documents stay whole, so the one at a source's cut comes in full and a
    source may exceed its target by less than one document.  Sources of empty
    texts alone have a target of 0 words and give nothing.
    """
    rows = documents.select(F.struct("*").alias("row"), "source", _key("doc_id", "text").alias("key"))
    keyed = cut_lineage(documents.select("source", _size("text").alias("size"), _key("doc_id", "text").alias("key")))
    cuts = bounded_broadcast(source_cuts(keyed, share, weights, max_epochs))
    copies = F.col("epochs") + F.when(F.col("key") <= F.col("cut_key"), 1).otherwise(0)
    return (
        rows.alias("d").join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
        .select("row.*")
    )
