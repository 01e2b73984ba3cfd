"""Helpers for tasks that read whole texts from Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def fold(column: str, parts: int) -> Column:
    """Which of ``parts`` folds a row belongs to: crc32 of its id written in decimal."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % parts


def lower_ascii_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text with A-Z lower-cased; other letters keep their case."""
    return (text or b"").lower().split()


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one piece hold about ``max_bytes``; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = sizes.to_numpy(zero_copy_only=False).astype("i8").cumsum()
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def share(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Send ``value`` to every Python worker once; the function returned gives it to tasks, with all it remembers from earlier ones."""
    sent = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def held() -> Any:
        box = sent.value
        if "value" not in box:
            box["value"] = cloudpickle.loads(box["packed"])
        return box["value"]

    return held


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column as one array, and the ``n + 1`` offsets of its rows (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, "i8")[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data or b"", "u1")[at[0] : at[-1]]
    return flat, at - at[0]


class Memo(dict):
    """A dictionary that computes missing values and starts afresh beyond ``limit`` entries."""

    def __init__(self, compute, limit: int = 2_000_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class WordTable:
    """The words of many texts, each distinct one computed on once.

    ``split`` cuts texts at single blanks into ``words`` (distinct), the word
    number of every occurrence and the offsets of the texts in it.  ``spread``
    lays out, for every occurrence, the values that its distinct word has.
    """

    def __init__(self, texts: pa.Array):
        lists = pc.split_pattern(texts, " ")
        coded = lists.flatten().dictionary_encode()
        self.words: list[str] = coded.dictionary.to_pylist()
        self.codes = coded.indices.to_numpy(zero_copy_only=False).astype("i8")
        self.offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype("i8")

    def spread(self, values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Positions in the joined ``values`` (4 bytes each) for all occurrences in order, and how many each has."""
        counts = np.fromiter(map(len, values), "i8", len(values)) // 4
        starts = np.cumsum(counts) - counts
        each = counts[self.codes]
        before = np.cumsum(each) - each
        return np.repeat(starts[self.codes] - before, each) + np.arange(each.sum()), each
