"""Vectors as short codes: product quantisation whose nearest entries are found in GNAT trees.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry of its codebook.  The codebooks are learned in rounds: Spark
assigns all parts and adds them up by entry; the entries move to the means.

The entries of a codebook hang in a geometric near-neighbour access tree
(GNAT).  A node has split points, and its other entries belong to the nearest
of them.  For every split point and every subtree the node keeps the range of
distances between the two.  By the triangle inequality, the distance from a
query to one split point so rules out subtrees of all others.

All components are whole numbers.  Distances are square roots, rounded, so a
subtree is left out only if it is further away by more than any rounding;
which entry is nearest is decided by whole squared distances, ties by number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlake.llm.text import share
from tweetlake.session import bounded_broadcast, cut_lineage

#: Split points of a node, and the entries that a leaf may hold.
SPLITS, LEAF = 12, 12
#: Components below this size give squared distances that floating-point numbers hold exactly.
EXACT = 1 << 21
#: More than the relative error of a rounded distance.
_SLACK = 1e-12
_FAR = np.iinfo("i8").max
_ROWS = 8192


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Between all rows of ``x`` and of ``y``, exact for whole numbers."""
    if max(np.abs(x).max(initial=0), np.abs(y).max(initial=0)) < EXACT:
        a, b = x.astype("f8"), y.astype("f8")
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype("i8")
    return np.stack([((x - row) ** 2).sum(1) for row in y], axis=1)


@dataclass
class _Node:
    """``entries`` are split points or, in a leaf, all entries; ``nearest[i, j]`` and ``furthest[i, j]`` bound
    the distances from split point i to subtree j."""

    entries: np.ndarray
    children: list[_Node | None]
    nearest: np.ndarray | None = None
    furthest: np.ndarray | None = None


class EntryTree:
    """Finds the nearest of the ``entries`` (rows of whole numbers) for many queries at once."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.root = self._build(np.arange(len(entries)))

    def _build(self, members: np.ndarray) -> _Node:
        if len(members) <= LEAF:
            return _Node(members, [])
        # Each further split point lies as far as possible from those before it.
        chosen, gap = [0], squared_distances(self.entries[members], self.entries[members[:1]])[:, 0]
        while len(chosen) < SPLITS and gap.max() > 0:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, squared_distances(self.entries[members], self.entries[members[chosen[-1:]]])[:, 0])
        if len(chosen) == 1:  # All entries are equal, and ties go to the first.
            return _Node(members[:1], [])
        distances = squared_distances(self.entries[members], self.entries[members[chosen]])
        owner, rest = distances.argmin(1), np.ones(len(members), bool)
        rest[chosen] = False
        distances = np.sqrt(distances.astype("f8"))
        groups = [rest & (owner == j) for j in range(len(chosen))]
        bound = lambda pick, empty: np.stack([pick(distances[g], axis=0) if g.any() else np.full(len(chosen), empty) for g in groups], 1)
        return _Node(members[chosen], [self._build(members[g]) if g.any() else None for g in groups],
                     bound(np.min, np.inf) * (1 - _SLACK), bound(np.max, -np.inf) * (1 + _SLACK))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of every query's nearest entry; of several, the first."""
        number, distance = np.full(len(queries), len(self.entries)), np.full(len(queries), _FAR)
        self._search(self.root, np.arange(len(queries)), queries, number, distance)
        return number, distance

    def _search(self, node: _Node, rows: np.ndarray, queries: np.ndarray, number: np.ndarray, distance: np.ndarray) -> None:
        found = squared_distances(queries[rows], self.entries[node.entries])
        least = found.min(1)
        first = np.where(found == least[:, None], node.entries, len(self.entries)).min(1)
        better = (least < distance[rows]) | ((least == distance[rows]) & (first < number[rows]))
        number[rows[better]], distance[rows[better]] = first[better], least[better]
        if not node.children:
            return
        found = np.sqrt(found.astype("f8"))
        low, high = found * (1 - _SLACK), found * (1 + _SLACK)
        for j, child in enumerate(node.children):
            if child is None:
                continue
            # Entries of the subtree are at least this far from the query, seen from any split point.
            gap = np.maximum(low - node.furthest[:, j], node.nearest[:, j] - high).max(1)
            near = gap <= np.sqrt(distance[rows].astype("f8")) * (1 + _SLACK)
            if near.any():
                self._search(child, rows[near], queries, number, distance)


def whole_vectors(vectors: DataFrame, scale: int, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vectors`` with ``point``: every component times ``scale``, rounded down; rows without such a point go.

    A vector that is null or empty or has a null or non-finite component has none.
    """
    x = F.col(vector)
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    point = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    return vectors.where((F.size(x) > 0) & F.forall(x, finite)).withColumn("point", point)


def _points(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """Rows x parts x components."""
    flat = batch.column("point").flatten().to_numpy()
    return flat.reshape(batch.num_rows, parts, len(flat) // max(batch.num_rows, 1) // parts)


def _moved(points: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry becomes the rounded-down mean of the parts nearest to it."""
    parts, n_entries, width = books.shape
    trees = share(points.sparkSession, [EntryTree(b) for b in books])

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, "i8"), np.zeros((parts, n_entries), "i8")
        for batch in batches:
            x = _points(batch, parts)
            for p, tree in enumerate(trees()):
                number, _ = tree.nearest(x[:, p])
                order = np.argsort(number, kind="stable")
                entries, first, n = np.unique(number[order], return_index=True, return_counts=True)
                if len(entries):
                    sums[p, entries] += np.add.reduceat(x[order, p], first)
                    counts[p, entries] += n
        p, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(p, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[p, entry]), pa.array(list(sums[p, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "n", "sums"])

    total = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]
    added = (points.select("point").mapInArrow(add_up, "part int, entry int, n long, sums array<long>")
             .groupBy("part", "entry").agg(F.sum("n").alias("n"), *total).collect())
    moved = books.copy()
    for row in added:  # At most one row for each entry.
        moved[row.part, row.entry] = [row[f"s{i}"] // row.n for i in range(width)]
    return moved


def learn_codebooks(points: DataFrame, parts: int = 4, n_entries: int = 256, rounds: int = 4, id_column: str = "vec_id") -> np.ndarray:
    """Codebooks (part x entry x component) for the ``point`` of all rows, which have one length.

    They start with the parts of the ``n_entries`` smallest ids, equal ids by
    their points; with fewer rows there are fewer entries.  An entry that no
    part is nearest to stays.  Without rows there are no entries.
    """
    first = points.orderBy(F.col(id_column).asc_nulls_last(), "point").select("point").limit(n_entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), "i8")
    seeds = np.array([row.point for row in first], "i8")
    books = np.ascontiguousarray(seeds.reshape(len(seeds), parts, -1).swapaxes(0, 1))
    for _ in range(rounds):
        books = _moved(points, books)
    return books


def encode_vectors(points: DataFrame, books: np.ndarray) -> DataFrame:
    """``points`` with ``code`` (the number of each part's nearest entry) and ``error`` (the squared distances' sum) for ``point``."""
    trees = share(points.sparkSession, [EntryTree(b) for b in books])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, _ROWS) for i in range(0, whole.num_rows, _ROWS)):
                x = _points(batch, len(books))
                found = [tree.nearest(x[:, p]) for p, tree in enumerate(trees())]
                codes = pa.array(list(np.stack([n for n, _ in found], 1).astype("i4")), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in kept), codes, pa.array(np.sum([d for _, d in found], 0))], [*kept, "code", "error"])

    kept = [c for c in points.columns if c not in ("point", "code", "error")]
    schema = points.select(*kept, F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return points.select(*kept, "point").mapInArrow(encode, schema)


def decode_vectors(codes: DataFrame, books: np.ndarray, scale: int) -> DataFrame:
    """Rows of ``encode_vectors`` with ``approximate``, the vector that their code stands for."""
    shared = codes.sparkSession.sparkContext.broadcast((books + 0.5) / scale)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = batch.column("code").flatten().to_numpy().reshape(batch.num_rows, len(books))
            vectors = shared.value[np.arange(len(books)), code].reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(vectors), pa.list_(pa.float64()))], [*batch.schema.names, "approximate"])

    return codes.mapInArrow(decode, codes.withColumn("approximate", F.array().cast("array<double>")).schema)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_error(coded: DataFrame, label: str = "label") -> DataFrame:
    """``coded`` with ``label_error``, the sum of ``error`` over all rows of the same label, nulls together."""
    coded = cut_lineage(coded)
    sums = coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(bounded_broadcast(sums), F.col(label).eqNullSafe(F.col("_label"))).drop("_label")
