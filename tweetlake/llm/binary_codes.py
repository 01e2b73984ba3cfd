"""Near-duplicate embeddings by randomly rotated binary codes.

A vector is rotated at random and reduced to the signs of its components.
With one stored factor, the mean agreement of vector and signs, the code gives
an unbiased estimate of the inner product with any other vector, and a bound
on the error that holds with high confidence.  Runs of code bits are also the
buckets in which pairs meet.  Only pairs whose estimate could still reach the
threshold are computed exactly, and only exact values make links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlake.llm.blocks import in_blocks, linked_groups, local_groups, pairs, whole_blocks
from tweetlake.session import cut_lineage

#: Least share of the pairs at the threshold that must meet in a bucket; closer pairs meet more surely.
RECALL = 0.97
#: Standard errors that an estimate may be off before a pair is given up.
CONFIDENCE = 4.0
SEED = 7


class Codes:
    """Rotations for vectors of ``size`` components: ``tables`` runs of ``bits`` bits, the first rotation for estimates."""

    def __init__(self, size: int, bits: int, tables: int):
        self.size, self.bits, self.tables = size, bits, tables
        draw = np.random.default_rng([SEED, size])
        turns = 1 + ceil(bits * tables / size)
        self.rotation = np.hstack([np.linalg.qr(draw.standard_normal((size, size)))[0] for _ in range(turns)])
        self.weights = 1 << np.arange(bits, dtype="i8")

    def encode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Rotated vectors, their signs, the correction factors, and the bucket key in each table."""
        turned = unit @ self.rotation
        own = turned[:, : self.size]
        signs = np.where(own > 0, 1.0, -1.0) / np.sqrt(self.size)
        factor = np.einsum("ij,ij->i", own, signs)
        bits = turned[:, self.size : self.size + self.bits * self.tables] > 0
        return own, signs, factor, bits.reshape(len(unit), self.tables, self.bits) @ self.weights


def _unit(column: pa.Array, size: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(-1, size)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _tables(n: int, threshold: float) -> tuple[int, int]:
    """Bits to a table, so that unrelated vectors share few buckets, and tables, so that ``RECALL`` holds."""
    bits = max(12, ceil(log2(max(n, 1) / 8)))
    meet = (1 - acos(threshold) / pi) ** bits
    return bits, ceil(log(1 - RECALL) / log(1 - meet))


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row per ``vec_id`` of ``embeddings`` (``vec_id, embedding``): ``n_links, component_id, kept``.

    Vectors are linked if their cosine is at least ``threshold``.  ``n_links``
    counts a vector's links, ``component_id`` is the smallest id reachable
    over them and ``kept`` marks the vector of that id.  Vectors that are
    null, empty or zero, or hold a null or non-finite component, link with
    nothing, nor do vectors of different lengths.  Rows that repeat an id
    count as one vector, the smallest; rows without an id are left out.
    Equal vectors are compared as one.
    """
    vectors = cut_lineage(embeddings.where(F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists("embedding", lambda x: x != 0))
    distinct = cut_lineage(usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    bits, tables = _tables(distinct.count(), threshold)

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                keys = Codes(int(size), bits, tables).encode(_unit(rows.column("embedding"), size))[3]
                for table in range(tables):
                    bucket = (keys[:, table] * tables + table) * 65536 + size % 65536
                    yield pa.RecordBatch.from_arrays([pa.array(bucket), *rows.columns], ["bucket", *rows.schema.names])

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, Codes] = {}
        for rows, block, part in whole_blocks(batches):
            if not rows.num_rows:
                continue
            column = rows["embedding"].combine_chunks()
            sizes = column.value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                code = codes.setdefault(size, Codes(size, bits, tables))
                unit = _unit(column.take(pa.array(own)), size)
                found = _links(code, unit, rows["bucket"].to_numpy()[own], block[own], part[own], threshold)
                if found is not None:
                    yield _report(rows.take(pa.array(own)), *found)

    columns = distinct.select(F.lit(0).cast("long").alias("bucket"), "embedding", "id", "copies").schema
    blocks = in_blocks(distinct.mapInArrow(spread, columns), "id")
    found = cut_lineage(blocks.mapInArrow(verify, "id long, other long, links long"))
    groups = linked_groups(found.select("id", "other").where(F.col("id") != F.col("other")).distinct())
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (distinct.join(links, "id", "left").join(groups, "id", "left")
               .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(classes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def _links(code: Codes, unit: np.ndarray, bucket: np.ndarray, block: np.ndarray, part: np.ndarray, threshold: float):
    """Linked pairs of rows, and which of them no earlier table has shown already."""
    turned, signs, factor, keys = code.encode(unit)
    table = (bucket // 65536) % code.tables
    error = CONFIDENCE * np.sqrt(np.maximum(1 - factor**2, 0) / factor**2 / max(code.size - 1, 1))
    found = []
    for i, j in pairs(block, part):
        for a in range(0, len(i), 1 << 15):
            x, y = i[a : a + (1 << 15)], j[a : a + (1 << 15)]
            estimate = np.einsum("ij,ij->i", signs[x], turned[y]) / factor[x]
            possible = estimate + error[x] >= threshold
            x, y = x[possible], y[possible]
            exact = np.einsum("ij,ij->i", unit[x], unit[y]) >= threshold
            x, y = x[exact], y[exact]
            if len(x):
                first = (keys[x] == keys[y]).argmax(1) == table[x]
                found.append((x, y, first))
    return tuple(map(np.concatenate, zip(*found))) if found else None


def _report(rows: pa.Table, i: np.ndarray, j: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    """For each linked row: its group within the block and its links, counted where a pair first meets."""
    ids, copies, n = rows["id"].to_numpy(), rows["copies"].to_numpy(), rows.num_rows
    links = np.bincount(i[first], copies[j[first]], n) + np.bincount(j[first], copies[i[first]], n)
    label = local_groups(n, i, j)
    told = (links > 0) | (label != np.arange(n))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[told]), pa.array(ids[label[told]]), pa.array(links[told].astype("i8"))], ["id", "other", "links"])
