"""Token ids as Parquet list columns, laid out for selective reads.

Documents are range-sorted by id before they are encoded, so the files
together hold one ordered stream of tokens.  Ids of tokens are
dictionary-encoded, ids and offsets of documents delta-encoded; row groups and
pages have fixed sizes and page indexes, so a reader touches the columns and
pages it needs and no more.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tweetlake.llm.text import Memo, WordTable, share, slices
from tweetlake.session import bounded_broadcast

LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#first": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}
#: The part of a tokenizer file by which white space separates words for good and letters stand apart from the rest.
_SPLIT = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
#: The same for a word without an apostrophe.
_PARTS = regex.compile(r"\p{L}+|\p{N}|[^\p{L}\p{N}]+")
#: Latin letters end here; NFC leaves a word of them alone.
_LATIN = "ɐ"


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder:
    """Encodes columns of texts with a tokenizer file; where the tokenizer allows it, each distinct run of letters once."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        steps = json.loads(definition)
        special = [t["content"] for t in steps["added_tokens"]]
        self.by_word = (
            json.dumps(_SPLIT) in json.dumps(steps["pre_tokenizer"])
            and [s["type"] for s in (steps["normalizer"] or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
            and not any(t["lstrip"] or t["rstrip"] for t in steps["added_tokens"])
            and not any(" " in content or content.isalpha() for content in special)
        )
        # A word with one of these may hold a contraction or a special token and goes to the tokenizer whole.
        self.marks = {"'", *(c for content in special for c in content if not c.isalpha())} if self.by_word else set()
        self.characters = byte_characters()
        self.parts = Memo(lambda part: array("I", self._ids(part)).tobytes(), 500_000)
        self.words = Memo(self._word, 1_000_000)

    def _word(self, word: str) -> bytes:
        """The ids of a word, 4 bytes each."""
        lower = word.lower()
        if lower.isascii() or max(lower) < _LATIN:
            if lower.isalpha():
                return self.parts[lower]
            if lower.isprintable() and self.marks.isdisjoint(lower):
                return b"".join([self.parts[part] for part in _PARTS.findall(lower)])
        return self.parts[word]

    def _ids(self, part: str) -> list[int]:
        if part.isalpha() and max(part) < _LATIN and part == part.lower():
            # Letters in lower case reach the model as they are.
            letters = part if part.isascii() else "".join([self.characters[b] for b in part.encode()])
            return [t.id for t in self.tokenizer.model.tokenize(letters)]
        return self.tokenizer.encode(part, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, and the number of ids of each text."""
        if not self.by_word:
            found = [e.ids for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], "u4"), np.array([len(ids) for ids in found], "i8")
        table = WordTable(pc.replace_substring(texts, "\n", " "))
        parts = [self.words[w] for w in table.words]
        at, each = table.spread(parts)
        ends = np.concatenate([[0], np.cumsum(each)])[table.offsets]
        return np.frombuffer(b"".join(parts), "<u4")[at], np.diff(ends)


def write_tokens(documents: DataFrame, tokenizer_path: str, path: str, end_id: int) -> None:
    """Write ``doc_id, part, first, n_tokens, tokens`` in ascending order of ``doc_id``, nulls first.

    ``end_id`` closes every document; a null text has no other token.
    ``first`` counts the tokens before a document in its part.  Rows that
    repeat an id follow each other in an order that depends on their texts.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = share(documents.sparkSession, TextEncoder(file.read()))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, written = shared(), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", 2 << 20):
            ids, counts = encoder.encode(pc.fill_null(batch.column("text"), ""))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
            ends = np.cumsum(counts)
            tokens = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(ids.astype("i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([part] * len(counts), pa.int32()), pa.array(written + ends - counts),
                 pa.array(counts), tokens], ["doc_id", "part", "first", "n_tokens", "tokens"])
            written += int(ends[-1])

    ordered = (documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
               .repartitionByRange("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key").select("doc_id", "text"))
    id_type = ordered.schema["doc_id"].dataType.simpleString()
    rows = ordered.mapInArrow(encode, f"doc_id {id_type}, part int, first long, n_tokens long, tokens array<int>")
    rows.write.options(**LAYOUT).parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens`` without reading any tokens; ``start`` counts all tokens before the document."""
    rows = spark.read.parquet(path)
    return _with_start(rows.select("doc_id", "part", "first", "n_tokens"), rows).select("doc_id", "start", "n_tokens")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, tokens``; a filter on ``doc_id`` reads matching pages alone."""
    rows = spark.read.parquet(path)
    return _with_start(rows, rows).select("doc_id", "start", "n_tokens", "tokens")


def _with_start(rows: DataFrame, stored: DataFrame) -> DataFrame:
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens")).collect()
    total, bases = 0, []
    for part, n in sorted((r.part, r.part_tokens) for r in sizes):
        bases.append((part, total))
        total += n
    bases = stored.sparkSession.createDataFrame(bases, "part int, base long")
    return rows.join(bounded_broadcast(bases), "part").withColumn("start", F.col("base") + F.col("first"))


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Adds ``ids_crc32`` to rows of ``read_tokens``, of the ids as little-endian 32-bit integers, and drops the tokens."""

    def checksum(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            values, ends = lists.flatten().to_numpy().astype("<u4"), np.cumsum(pc.list_value_length(lists).to_numpy())
            sums = [zlib.crc32(values[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    schema = tokens.select("doc_id", "start", "n_tokens", F.lit(0).cast("long").alias("ids_crc32")).schema
    return tokens.mapInArrow(checksum, schema)
