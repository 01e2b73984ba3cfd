"""Near-duplicate documents by SimHash, found with deletion-variant signatures.

A document's fingerprint has a bit for each bit that more than half of its
shingle hashes set.  To find all fingerprints within ``max_bits`` bits of each
other, fingerprints are cut into so few segments that any two of them agree in
one segment up to at most one bit.  Each segment is indexed as it is and once
for every bit left out, so such a pair shares an index entry by plain
equality; the full distance then decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlake.llm.blocks import in_blocks, linked_groups, local_groups, pairs, whole_blocks
from tweetlake.llm.text import lower_ascii_words, slices
from tweetlake.session import cut_lineage

SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = lower_ascii_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[shingle_words - 1 :])] or [digest(joined, SEED)]
    values = np.array(hashes, "<u8")
    totals = sum(np.unpackbits(values[k : k + 65536].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
                 for k in range(0, len(values), 65536))
    return int(np.packbits(totals * 2 > len(values), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Every row of ``documents`` as the struct ``row``, with its text's ``fingerprint`` as a signed long."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], "u8")
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(values.view("i8"))], ["row", "fingerprint"])

    rows = documents.select(F.struct("*").alias("row"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(compute, rows.select("row", F.lit(0).cast("long").alias("fingerprint")).schema)


def _signatures(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """``(bucket, fingerprint)`` for each segment as it is and with each of its bits left out."""
    n = max_bits // 2 + 1  # max_bits differing bits over n segments leave one with at most one
    bounds = [64 * k // n for k in range(n + 1)]
    masks = []
    for a, b in zip(bounds, bounds[1:]):
        segment = (1 << b) - (1 << a)
        masks += [segment, *(segment & ~(1 << bit) for bit in range(a, b))]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    variant = F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("variant", "mask")
    return fingerprints.select("fingerprint", variant).select(
        F.xxhash64("variant", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket"), "fingerprint")


def similar_fingerprints(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Edges ``(id, other)`` that connect all distinct fingerprints within ``max_bits`` bits of each other."""

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block, part in whole_blocks(batches):
            values = rows["fingerprint"].to_numpy()
            found = [(i[near], j[near]) for i, j in pairs(block, part)
                     if (near := np.bitwise_count((values[i] ^ values[j]).view("u8")) <= max_bits).any()]
            if found:
                label = local_groups(len(values), *map(np.concatenate, zip(*found)))
                edge = label != np.arange(len(values))
                yield pa.RecordBatch.from_arrays([pa.array(values[edge]), pa.array(values[label[edge]])], ["id", "other"])

    blocks = in_blocks(_signatures(fingerprints, max_bits), "fingerprint")
    return blocks.mapInArrow(verify, "id long, other long").distinct()


def _grouped(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, text_key, fingerprint, group, component_id`` of every document."""
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    prints = with_fingerprints(keyed, shingle_words)
    prints = cut_lineage(prints.select("row.doc_id", "row.text_key", "fingerprint"))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = linked_groups(similar_fingerprints(distinct.select("fingerprint"), max_bits))
    named = distinct.join(groups, F.col("fingerprint") == F.col("id"), "left").select(
        "fingerprint", "first_id", F.coalesce("component_id", "fingerprint").alias("group"))
    first = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(first, "group").drop("first_id"), "fingerprint")


def simhash_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``documents`` (``doc_id, text``): ``doc_id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id reachable over links.
    ``fingerprint`` is written as 16 hex digits.  A null text counts as empty;
    all documents without words share fingerprint 0.  A null id names a group
    only if the group has no other.
    """
    return _grouped(documents, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; all its columns unchanged.

    Of rows that repeat both id and text a single one stays.
    """
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    kept = (_grouped(documents, shingle_words, max_bits).groupBy("group").agg(F.min(rank).alias("first"))
            .select(F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key")))
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    return (rows.join(kept, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
            .dropDuplicates(["doc_id", "text_key"]).select("row.*"))
