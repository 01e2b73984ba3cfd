"""SentencePiece encoding that keeps every piece's place in the source text.

A text is first normalised as the model prescribes: at each position the
longest prefix known to the model's compiled character map is replaced, and
white space becomes a visible mark.  The normaliser records which source byte
each normalised byte came from.  The sentencepiece library then segments the
normalised text, and the recorded alignment projects each piece back to a span
of source bytes.

No piece of the usual models continues across the start of a word, so words
are segmented once and looked up afterwards.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from tweetlake.llm.text import WordTable, slices

#: Segmented words that a task remembers at most.
WORDS_KEPT = 1_000_000
MARK = "▁"
_MARK = MARK.encode()
_WORDS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6


class CharacterMap:
    """A model's compiled character map: a double-array trie from source prefixes to replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``text`` from ``at`` on."""
        if not self.units:
            return None
        found = None
        place = _offset(self.units[0])
        for i in range(at, len(text)):
            place ^= text[i]
            unit = self.units[place]
            if unit & 0x800000FF != text[i]:
                break
            place ^= _offset(unit)
            if unit >> 8 & 1:
                found = i + 1 - at, self.units[place] & 0x7FFFFFFF
        if found is None:
            return None
        length, start = found
        return length, self.replacements[start : self.replacements.index(b"\0", start)]


def _offset(unit: int) -> int:
    return unit >> 10 << (unit >> 6 & 8)


@dataclass
class Encoding:
    """Piece ids and, for each piece, where its source bytes begin and end."""

    ids: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


class PieceEncoder:
    """Encodes and decodes with one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        proto = model_format.ModelProto()
        proto.ParseFromString(model)
        self.rules = model_format.NormalizerSpec()
        self.rules.CopyFrom(proto.normalizer_spec)
        self.suffix_marks = proto.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        kept = sorted((p.piece.encode() for p in proto.pieces if p.type == _USER_DEFINED), key=len, reverse=True)
        self.kept = re.compile(b"|".join(map(re.escape, kept))) if kept else None
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        by_word = not any(MARK in p.piece.lstrip(MARK) for p in proto.pieces)
        # The same pieces without normalisation, for text that is normalised already.
        spec = proto.normalizer_spec
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.split = _WORDS.findall if by_word else lambda text: [text] if text else []
        self.sizes = [len(p.piece.encode()) if p.type in (_NORMAL, _USER_DEFINED) else None for p in proto.pieces]
        # For a piece that stands for a byte: the length of the character that this byte begins.
        self.lead = {i: 1 + sum(int(p.piece[3:5], 16) >= b for b in (0xC0, 0xE0, 0xF0))
                     for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.words: dict[str, tuple[bytes, bytes]] = {}
        self.plain = not (self.map.units or self.kept or self.rules.remove_extra_whitespaces or self.suffix_marks)
        self.plain_words = by_word and self.plain and self.rules.add_dummy_prefix and self.rules.escape_whitespaces

    def _segment(self, words: Iterable[str]) -> None:
        """Remember the ids of normalised words and the length in bytes of each piece."""
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        new = list(dict.fromkeys(w for w in words if w not in self.words))
        for word, ids in zip(new, self.segmenter.encode(new, num_threads=1)):
            sizes = [self.sizes[i] for i in ids]
            if None in sizes:
                sizes = self._sizes_with_bytes(word, ids)
            self.words[word] = array("I", ids).tobytes(), array("I", sizes).tobytes()

    def _sizes_with_bytes(self, word: str, ids: list[int]) -> list[int]:
        """Piece lengths where characters outside the vocabulary became one piece per byte, or unknown pieces.

        The last piece of such a character gets all its bytes.
        """
        if any(self.sizes[i] is None and i not in self.lead for i in ids):
            return [p.end - p.begin for p in self.segmenter.encode(word, return_type="proto", num_threads=1).pieces]
        sizes, left = [], 0
        for i in ids:
            if self.sizes[i] is not None:
                sizes.append(self.sizes[i])
                continue
            if not left:
                left = length = self.lead[i]
            left -= 1
            sizes.append(0 if left else length)
        return sizes

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes, and its end, the source byte it stems from."""
        space = _MARK if self.rules.escape_whitespaces else b" "
        if self.plain:
            out = text.replace(b" ", space)
            source = np.arange(len(text) + 1)
            if len(space) > 1:
                source = np.repeat(source, np.append(np.where(np.frombuffer(text, "u1") == 32, len(space), 1), 1))
            if text and self.rules.add_dummy_prefix:
                out, source = space + out, np.concatenate([np.zeros(len(space), "i8"), source])
            return out, source
        parts: list[bytes] = []
        origin: list[int] = []
        at, blank = 0, self.rules.remove_extra_whitespaces
        while at < len(text):
            if self.kept and (match := self.kept.match(text, at)):
                size, new = match.end() - at, match[0]
            elif (mapped := self.map.longest(text, at)) is not None:
                size, new = mapped
            else:
                size = 1 + sum(text[at] >= lead for lead in (0xC0, 0xE0, 0xF0))
                new = text[at : at + size]
            if self.rules.remove_extra_whitespaces:
                while blank and new.startswith(b" "):
                    new = new[1:]
                blank = new.endswith(b" ") if new else blank
            new = new.replace(b" ", space)
            parts.append(new)
            origin += [at] * len(new)
            at += size
        out, end = b"".join(parts), len(text)
        if self.rules.remove_extra_whitespaces:
            while out.endswith(space):
                out = out[: -len(space)]
                end = origin[len(out)]
        origin = [*origin[: len(out)], end]
        if out and self.rules.add_dummy_prefix:
            first = origin[0]
            if self.suffix_marks:
                out, origin = out + space, [*origin, *[end] * len(space)]
            else:
                out, origin = space + out, [*[first] * len(space), *origin]
        return out, np.array(origin)

    def encode(self, texts: pa.Array) -> list[Encoding]:
        """Ids as the library gives them for each text, with each piece's span of source bytes."""
        if not self.plain_words:
            return [self._encode_aligned(t.encode()) for t in texts.to_pylist()]
        # With single blanks between words the alignment is plain, and whole columns are encoded at once.
        single = pc.invert(pc.match_substring_regex(texts, f"^$|^ | $|  |{MARK}"))
        fast = iter(self._encode_words(WordTable(texts.filter(single))))
        return [next(fast) if plain else self._encode_aligned(text.as_py().encode())
                for plain, text in zip(single.to_pylist(), texts)]

    def _encode_words(self, table: WordTable) -> Iterator[Encoding]:
        marked = [MARK + w for w in table.words]
        self._segment(marked)
        parts = [self.words[w] for w in marked]
        at, each = table.spread([p[0] for p in parts])
        ids = np.frombuffer(b"".join([p[0] for p in parts]), "<i4")[at]
        sizes = np.frombuffer(b"".join([p[1] for p in parts]), "<u4")[at]
        # A word's mark has the length of its blank and the rest; a text's first mark stands for nothing.
        ends = np.cumsum(sizes, dtype="i8") - (len(_MARK) - 1) * np.repeat(np.arange(len(each)), each)
        words_before = np.concatenate([[0], np.cumsum(each)])
        size_before = 0
        for first, last in zip(table.offsets[:-1].tolist(), table.offsets[1:].tolist()):
            a, b = words_before[first], words_before[last]
            own = ends[a:b] - (size_before + len(_MARK))
            size_before = ends[b - 1] - (len(_MARK) - 1)
            yield Encoding(ids[a:b], np.concatenate([[0], own[:-1]]), own)

    def _encode_aligned(self, text: bytes) -> Encoding:
        normalised, source = self.normalise(text)
        words = self.split(normalised.decode())
        self._segment(words)
        parts = [self.words[w] for w in words]
        edges = source[np.cumsum(np.frombuffer(b"".join([bytes(4), *[p[1] for p in parts]]), "<u4"), dtype="i8")]
        return Encoding(np.frombuffer(b"".join([p[0] for p in parts]), "<i4"), edges[:-1], edges[1:])

    def decode(self, ids: list[int]) -> str:
        """The library's text for ``ids``."""
        return self.library.decode(ids, num_threads=1)


def _read_model(spark: SparkSession, path: str) -> bytes:
    """A model file's bytes from any storage Spark reads, or from the local disk."""
    local = path.removeprefix("file://")
    if "://" not in local:
        with open(local, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).head().content)


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Every row of ``documents`` as the struct ``row``, with ``ids``, ``begins`` and ``ends`` of its text's pieces.

    ``begins`` and ``ends`` are byte positions in the UTF-8 text.  A null text
    has no pieces, like an empty one.
    """
    model = _read_model(documents.sparkSession, model_path)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in slices(batches, "text", 1 << 20):
            found = encoder.encode(pc.fill_null(batch.column("text"), ""))
            lists = [pa.array([getattr(e, c) for e in found], pa.list_(pa.int32())) for c in ("ids", "begins", "ends")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *lists], ["row", "ids", "begins", "ends"])

    rows = documents.select(F.struct("*").alias("row"), F.col("text"))
    empty = F.array().cast("array<int>")
    return rows.mapInArrow(encode, rows.select("row", *[empty.alias(c) for c in ("ids", "begins", "ends")]).schema)


def round_trip_digests(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode every text and return digests instead of the pieces.

    One row per row of ``documents``: ``doc_id``, ``n_tokens``, ``ids_sha256``
    (of the decimal ids joined by commas), ``decoded_sha256`` (of the decoded
    text) and ``covered_bytes``, the source bytes that the pieces' spans cover.
    """
    model = _read_model(documents.sparkSession, model_path)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in slices(batches, "text"):
            found = encoder.encode(pc.fill_null(batch.column("text"), ""))
            counts = [len(e.ids) for e in found]
            numbers = pa.array(np.concatenate([e.ids for e in found])).cast(pa.string())
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), numbers)
            ids = [sha(text) for text in pc.binary_join(lists, ",").to_pylist()]
            texts = [sha(encoder.decode(e.ids.tolist())) for e in found]
            covered = [int((e.ends - e.begins).sum()) for e in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(texts, pa.string()), pa.array(covered, pa.int64())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"])

    rows = documents.select("doc_id", F.col("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        digest, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long")
