"""Compare the rows of a bucket with each other in blocks of bounded size.

Rows that share a bucket are candidates for a link.  A crowded bucket is dealt
over several blocks, one for each pair of its parts, so no task holds a whole
bucket and no pair is missed.  A block reports each row's links and, instead
of all linked pairs, one edge per row towards its group within the block;
those edges connect whatever the pairs connect.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlake.operators.identity import connected_ids
from tweetlake.session import bounded_broadcast

#: Rows of one part of a crowded bucket, and rows that a task compares at a time.
PART_ROWS, CHUNK_ROWS = 1000, 16_000


def in_blocks(rows: DataFrame, unique: str) -> DataFrame:
    """Deal rows with a ``bucket`` into sorted blocks; adds ``lo, hi, part``.

    Rows of one ``(bucket, lo, hi)`` come together.  ``unique`` tells the rows
    of a bucket apart.  Two rows of different parts meet in one block, two of
    the same part in the block where ``lo = hi``.
    """
    crowded = (rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > PART_ROWS)
               .select("bucket", F.ceil(F.col("n") / PART_ROWS).cast("int").alias("parts")))
    parts = F.coalesce(F.col("parts"), F.lit(1))
    return (
        rows.join(bounded_broadcast(crowded), "bucket", "left")
        .withColumn("part", F.pmod(F.xxhash64(unique), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("lo", F.least("part", "other")).withColumn("hi", F.greatest("part", "other"))
        .drop("parts", "other")
        .repartition("bucket", "lo", "hi").sortWithinPartitions("bucket", "lo", "hi")
    )


def whole_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """``(rows, block number, part)`` for successive runs of complete blocks of more than one row."""
    kept: list[pa.RecordBatch] = []

    def numbered(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = [table[c].to_numpy() for c in ("bucket", "lo", "hi")]
        new = np.ones(table.num_rows, bool)
        new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        return new, np.cumsum(new)

    def crowd(table: pa.Table, block: np.ndarray) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        shared = np.bincount(block)[block] > 1
        table = table.filter(pa.array(shared))
        part = np.where(table["lo"].to_numpy() == table["hi"].to_numpy(), -1, table["part"].to_numpy())
        return table, block[shared], part

    for batch in batches:
        kept.append(batch)
        if sum(b.num_rows for b in kept) < CHUNK_ROWS:
            continue
        table = pa.Table.from_batches(kept)
        new, block = numbered(table)
        cut = int(np.flatnonzero(new)[-1])
        yield crowd(table.slice(0, cut), block[:cut])
        kept = table.slice(cut).to_batches()
    if kept:
        table = pa.Table.from_batches(kept)
        yield crowd(table, numbered(table)[1])


def pairs(block: np.ndarray, part: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows that meet in their block, as arrays ``i < j``, a bounded number at a time."""
    i, distance = np.arange(len(block)), 1
    while True:
        i = i[: np.searchsorted(i, len(block) - distance)]
        i = i[block[i] == block[i + distance]]
        if not len(i):
            return
        meet = (part[i] < 0) | (part[i] != part[i + distance])
        yield i[meet], i[meet] + distance
        distance += 1


def local_groups(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that the links ``i``-``j`` connect it with."""
    label = np.arange(n)
    while len(i):
        before = label.copy()
        np.minimum.at(label, i, label[j])
        np.minimum.at(label, j, label[i])
        label = label[label]
        if np.array_equal(before, label):
            break
    return label


def linked_groups(edges: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id on an edge ``(id, other)``: the smallest id it is connected with."""
    both = edges.select(F.col("id").alias("user_id"), F.col("other").alias("username")).union(
        edges.select("other", "other")).distinct()
    return connected_ids(both).select(F.col("user_id").alias("id"), F.col("label").alias("component_id"))
