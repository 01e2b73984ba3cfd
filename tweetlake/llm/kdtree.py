"""Exact top-k search by inner product with one KD-tree per shard.

Candidates are dealt over shards of bounded size; each shard becomes a tree by
median splits, with a tight bounding box around every node.  A query visits a
tree's nodes in the order of the best inner product their boxes allow and
stops when no box can beat the k-th score it has.  Each query first searches
one shard; its k-th score there then travels with it to all the others.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tweetlake.session import cut_lineage

#: Candidates or queries that one task searches, queries whose bounds it holds at a time, and points of a leaf.
SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 16_384, 512, 128


class KDTree:
    """A tree over integer points; equal scores rank by smaller id."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.order = np.argsort(ids, kind="stable")
        self.children: list[tuple[int, int] | None] = []
        self.spans: list[tuple[int, int]] = []
        low, high = [], []
        waiting = [(0, len(ids), -1, 0)]
        while waiting:
            a, b, parent, side = waiting.pop()
            node = len(self.spans)
            if parent >= 0:
                self.children[parent][side] = node
            rows = points[self.order[a:b]]
            low.append(rows.min(0))
            high.append(rows.max(0))
            self.spans.append((a, b))
            if b - a <= LEAF_ROWS or not (high[-1] > low[-1]).any():
                self.children.append(None)
                continue
            self.children.append([-1, -1])
            middle = (b - a) // 2
            self.order[a:b] = self.order[a:b][np.argpartition(rows[:, (high[-1] - low[-1]).argmax()], middle)]
            waiting += [(a, a + middle, node, 0), (a + middle, b, node, 1)]
        self.low, self.high = np.array(low), np.array(high)
        self.ids, self.points = ids[self.order], points[self.order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that each node's box allows each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, bounds: np.ndarray, own: int, k: int, floor: float) -> list[tuple[int, int]]:
        """Up to ``k`` ``(score, id)`` with scores of at least ``floor``, leaving out the id ``own``."""
        best: list[tuple[int, int]] = []
        frontier = [(-bounds[0], 0)]
        while frontier and -frontier[0][0] >= floor:
            node = heapq.heappop(frontier)[1]
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= floor:
                        heapq.heappush(frontier, (-bounds[child], child))
                continue
            a, b = self.spans[node]
            scores = self.points[a:b] @ query
            for i in np.flatnonzero(scores >= floor):
                if self.ids[a + i] != own:
                    entry = int(scores[i]), -int(self.ids[a + i])
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    elif entry > best[0]:
                        heapq.heapreplace(best, entry)
            if len(best) == k:
                floor = max(floor, best[0][0])
        return [(score, -i) for score, i in best]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Points as doubles where all inner products stay exact in them, else as Python integers."""
    points = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    largest = float(np.abs(points.astype("f8")).max(initial=0))
    return points.astype("f8") if size * largest**2 < 2**53 else points.astype(object)


def _search(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        sizes = candidates["point"].combine_chunks().value_lengths().to_numpy()
        for size in np.unique(sizes).tolist():
            rows = candidates.filter(pa.array(sizes == size))
            asked = queries.filter(pa.array(queries["query"].combine_chunks().value_lengths().to_numpy() == size))
            if not asked.num_rows:
                continue
            tree = KDTree(rows["vec_id"].to_numpy(), _matrix(rows["point"].combine_chunks(), size))
            points, own = _matrix(asked["query"].combine_chunks(), size), asked["query_id"].to_numpy()
            floors = asked["floor"].to_numpy()
            for start in range(0, len(points), BLOCK_ROWS):
                bounds = tree.bounds(points[start : start + BLOCK_ROWS])
                for i, allowed in enumerate(bounds, start):
                    best = tree.search(points[i], allowed, own[i], k, floors[i])
                    found["query_id"] += [own[i]] * len(best)
                    found["vec_id"] += [v for _, v in best]
                    found["score"] += [s for s, _ in best]
        return pa.table(found, schema=pa.schema([(c, pa.int64()) for c in found]))

    return search


def top_inner_products(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of every query: ``query_id, rank, vec_id, score``.

    ``points`` has ``vec_id`` and ``point`` (an array of whole numbers);
    ``queries`` has the ``vec_id`` of those that ask.  A query never finds
    itself, nor points of another length.  Ties rank by smaller id.  Rows
    without an id, without a point or with a null inside it take no part; rows
    that repeat an id count as one, the smallest.
    """
    valid = (F.size("point") > 0) & F.forall("point", lambda x: x.isNotNull())
    points = cut_lineage(points.where(F.col("vec_id").isNotNull() & valid).groupBy("vec_id").agg(F.min("point").alias("point")))
    ids = queries.select("vec_id").distinct()
    asked = cut_lineage(points.join(ids, "vec_id", "left_semi").select(F.col("vec_id").alias("query_id"), F.col("point").alias("query")))
    n_shards, n_groups = (max(1, ceil(df.count() / SHARD_ROWS)) for df in (points, asked))
    number = lambda column, n, seed: F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(n)).cast("int")
    shards = points.withColumn("shard", number("vec_id", n_shards, 0))
    asked = asked.withColumn("home", number("query_id", n_shards, 1)).withColumn("group", number("query_id", n_groups, 2))
    found = "query_id long, vec_id long, score long"

    at_home = asked.withColumn("shard", F.col("home")).withColumn("floor", F.lit(float("-inf")))
    first = cut_lineage(at_home.groupBy("shard").cogroup(shards.groupBy("shard")).applyInArrow(_search(k), found))
    reached = first.groupBy("query_id").agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("n"))
    floor = F.when(F.col("n") == k, F.col("kth").cast("double")).otherwise(F.lit(float("-inf")))
    elsewhere = (
        asked.join(reached, "query_id", "left").withColumn("floor", floor)
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))).where(F.col("shard") != F.col("home")))
    for_groups = shards.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
    rest = elsewhere.groupBy("shard", "group").cogroup(for_groups.groupBy("shard", "group")).applyInArrow(_search(k), found)

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return (first.unionByName(rest).withColumn("rank", place).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
