"""Byte-level BPE: propose tokens greedily, check them all at once, merge only where the check fails.

A word is cut into the longest tokens that fit, from left to right.  Such a
proposal is what merging would give if no two neighbouring tokens would have
been merged across their border on the way, which arrays check for all
neighbours of all new words together.  The words that fail are merged pair by
pair, in the order of the vocabulary's merges.

Texts are cut at blanks first, and every distinct word is encoded once per
task.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tweetlake.llm.text import share, slices
from tweetlake.llm.tokens import byte_characters

#: How byte-level tokenizers split a text into words.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space after a blank; only there can a word begin elsewhere than at a blank's left.
_WIDE_GAP = r" [\s\x{0B}\x{85}\p{Z}]"
_BYTES, _NEVER = 256, np.iinfo("i8").max
#: Words of up to so many bytes are merged together, longer ones one by one.
_SHORT = 64
#: Distinct words that a task remembers.
_KNOWN_WORDS = 1_000_000


def _library_words(text: str) -> list[str]:
    """The words of a text as the tokenizers library splits it."""
    return [text[a:b] for _, (a, b) in pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]


def _newer_letters() -> frozenset[str]:
    """Letters and digits that the tokenizers library does not know as such, as its Unicode tables are older."""
    found = []
    for kind, example in ((r"\p{L}", "a"), (r"\p{N}", "1")):
        known = "".join(regex.findall(kind, "".join(map(chr, (c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)))))
        for run in _library_words(known):
            if len(_library_words(example + run[0])) > 1:
                found += run
    return frozenset(found)


class ByteEncoder:
    """Encodes and decodes with a byte-level BPE file of the tokenizers library.

    Symbols are numbered in the order in which merging makes them: the 256
    bytes, then one for each merge.  A symbol's ``left`` and ``right`` are the
    two it is made of.
    """

    def __init__(self, definition: str):
        steps = json.loads(definition)
        split = steps["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or steps["normalizer"]:
            raise ValueError("not a plain byte-level tokenizer")
        byte_of = {c: b for b, c in byte_characters().items()}
        vocabulary, merges = steps["model"]["vocab"], steps["model"]["merges"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        symbol = {c: b for c, b in byte_of.items()} | {a + b: _BYTES + i for i, (a, b) in enumerate(pairs)}
        self.left = np.array([*range(_BYTES), *(symbol[a] for a, _ in pairs)])
        self.right = np.array([*range(_BYTES), *(symbol[b] for _, b in pairs)])
        keys = self.left[_BYTES:] << 32 | self.right[_BYTES:]
        order = np.argsort(keys)
        self.pair_keys, self.pair_symbols = keys[order], order + _BYTES
        self.merged = dict(zip(keys.tolist(), range(_BYTES, _BYTES + len(keys))))
        names = [byte_characters()[b] for b in range(_BYTES)] + [a + b for a, b in pairs]
        self.ids = np.array([vocabulary[name] for name in names], "<u4")
        spelt = [bytes(map(byte_of.__getitem__, name)) for name in names]
        # A token that merging never makes of its own bytes cannot be proposed.
        sound = self._never_cross(self.left, self.right, whole=False)
        self.symbols = {text: i for i, text in enumerate(spelt) if i < _BYTES or sound[i]}
        self.longest = max(map(len, self.symbols))
        self.special = {t["content"]: t["id"] for t in steps["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.bytes_of = dict(zip(self.ids.tolist(), spelt)) | {i: s.encode() for s, i in self.special.items()}
        self.newer_letters = _newer_letters()
        self.known: dict[str, bytes] = {}

    def _never_cross(self, a: np.ndarray, b: np.ndarray, whole: bool = True) -> np.ndarray:
        """Whether merging keeps each ``a`` and the ``b`` behind it apart; without ``whole``, until both are complete.

        Undoes the two tokens' merges, latest first.  Where the symbols at the
        border form a pair, it must not be due before one of them was used up.
        """
        apart, rows = np.ones(len(a), bool), np.arange(len(a))
        until_a, until_b = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(rows):
            if whole:
                due = self._due(a, b)
                # Of two equal pairs that overlap, the left one is merged first.
                crossed = (due < until_a) & (due <= until_b) & (due < _NEVER)
                apart[rows[crossed]] = False
            else:
                crossed, whole = np.zeros(len(rows), bool), True
            more = ~crossed & (np.maximum(a, b) >= _BYTES)
            rows, a, b, until_a, until_b = (x[more] for x in (rows, a, b, until_a, until_b))
            undo_a = a > b
            until_a, until_b = np.where(undo_a, a, until_a), np.where(undo_a, until_b, b)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return apart

    def _propose(self, word: bytes) -> list[int]:
        """The longest tokens that fit, from left to right."""
        symbols, found, start = self.symbols, [], 0
        while start < len(word):
            end = min(len(word), start + self.longest)
            while (symbol := symbols.get(word[start:end])) is None:
                end -= 1
            found.append(symbol)
            start = end
        return found

    def _due(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The symbol that each pair merges into, or ``_NEVER``."""
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_symbols[at], _NEVER)

    def _merge_short(self, words: list[bytes]) -> list[list[int]]:
        """The symbols of many words: each round merges every word's first due pair wherever the word has it."""
        symbols = np.frombuffer(b"".join(words), "u1").astype("i8")
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done = []
        while len(symbols):
            first = np.diff(owner, prepend=-1) != 0
            due = np.append(np.where(first[1:], _NEVER, self._due(symbols[:-1], symbols[1:])), _NEVER)
            least = np.minimum.reduceat(due, np.flatnonzero(first))[np.cumsum(first) - 1]
            more = least < _NEVER
            done.append((owner[~more], symbols[~more]))
            symbols, owner, hit = symbols[more], owner[more], (due == least)[more]
            least = least[more]
            # Where equal pairs overlap, every other one merges, from the left.
            place = np.arange(len(hit))
            hit &= (place - np.maximum.accumulate(np.where(hit, -1, place))) % 2 == 1
            symbols[hit] = least[hit]
            stay = ~np.concatenate([[False], hit[:-1]]) if len(hit) else hit
            symbols, owner = symbols[stay], owner[stay]
        owner, symbols = (np.concatenate(part) for part in zip(*done))
        ends = np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        symbols = symbols[np.argsort(owner, kind="stable")].tolist()
        return [symbols[a:b] for a, b in zip([0, *ends], ends)]

    def _merge(self, word: bytes) -> list[int]:
        """The symbols of a word of any length, by merging pairs in order."""
        symbols, merged = list(word), self.merged
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        due = [(m, i) for i in range(len(word) - 1) if (m := merged.get(symbols[i] << 32 | symbols[i + 1]))]
        heapq.heapify(due)
        while due:
            m, i = heapq.heappop(due)
            j = after[i]
            if symbols[i] < 0 or j == len(word) or merged.get(symbols[i] << 32 | symbols[j]) != m:
                continue
            symbols[i], symbols[j], after[i] = m, -1, after[j]
            if after[i] < len(word):
                before[after[i]] = i
            for first, second in ((before[i], i), (i, after[i])):
                if first >= 0 and second < len(word) and (n := merged.get(symbols[first] << 32 | symbols[second])):
                    heapq.heappush(due, (n, first))
        return [s for s in symbols if s >= 0]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words (4 bytes each)."""
        spelt = [w.encode() for w in words]
        proposed = [self._propose(w) for w in spelt]
        flat = np.fromiter((s for p in proposed for s in p), "i8")
        ends = np.cumsum(np.fromiter(map(len, proposed), "i8", len(proposed)))
        crossed = np.append(~self._never_cross(flat[:-1], flat[1:]), False) if len(flat) else np.zeros(0, bool)
        crossed[ends - 1] = False
        failing = np.unique(np.searchsorted(ends, np.flatnonzero(crossed), "right")).tolist()
        short = [i for i in failing if len(spelt[i]) <= _SHORT]
        for i, found in zip(short, self._merge_short([spelt[i] for i in short]) if short else []):
            proposed[i] = found
        for i in failing:
            if len(spelt[i]) > _SHORT:
                proposed[i] = self._merge(spelt[i])
        ids = self.ids
        self.known.update((w, ids[p].tobytes()) for w, p in zip(words, proposed))

    def _words(self, text: str) -> list[str]:
        """A text's words and special tokens."""
        parts = self.specials.split(text) if any(map(text.__contains__, self.special)) else [text]
        split = _WORDS.findall
        if not text.isascii() and not self.newer_letters.isdisjoint(text):
            split = _library_words
        return [w for part in parts for w in ([part] if part in self.special else split(part))]

    def _encode_distinct(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, 4 bytes each."""
        if len(self.known) > _KNOWN_WORDS:
            self.known = {}
        if not self.known:
            self.known = {s: np.uint32(i).astype("<u4").tobytes() for s, i in self.special.items()}
        words = [self._words(t) for t in texts]
        if new := list({w for found in words for w in found if w not in self.known}):
            self._learn(new)
        return [b"".join([self.known[w] for w in found]) for found in words]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text, 4 bytes each, little-endian."""
        whole = pc.match_substring_regex(texts, _WIDE_GAP)
        for special in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, special))
        lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype("i8")
        ends = np.cumsum(counts)
        inner = np.ones(int(ends[-1]), bool)
        inner[ends - counts] = False
        words = lists.flatten()
        words = pc.if_else(pa.array(inner), pc.binary_join_element_wise(" ", words, ""), words)
        coded = words.dictionary_encode()
        ids = np.array([*self._encode_distinct(coded.dictionary.to_pylist()), b""], object)[coded.indices.to_numpy()]
        found = [b"".join(ids[a:b].tolist()) for a, b in zip((ends - counts).tolist(), ends.tolist())]
        rest = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        for i, text in zip(rest.tolist(), self._encode_distinct(texts.take(pa.array(rest)).to_pylist())):
            found[i] = text
        return found

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, special tokens included; unknown ids give nothing, broken characters a mark each."""
        return b"".join([self.bytes_of.get(i, b"") for i in ids]).decode("utf-8", "replace")


def _shared_encoder(spark: SparkSession, tokenizer_path: str) -> Callable[[], ByteEncoder]:
    """An encoder made once; its size is that of the vocabulary."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return share(spark, ByteEncoder(file.read()))


def encode_byte_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every row of ``documents`` as the struct ``row``, with the token ids of its ``text``.

    A null text has no tokens, like an empty one.  Repeated rows stay.
    """
    shared = _shared_encoder(documents.sparkSession, tokenizer_path)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared()
        for batch in slices(batches, "text"):
            found = encoder.encode(pc.fill_null(batch.column("text"), ""))
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("row"), ids], ["row", "ids"])

    rows = documents.select(F.struct("*").alias("row"), "text")
    return rows.mapInArrow(encode, rows.select("row", F.array().cast("array<int>").alias("ids")).schema)


def decode_byte_tokens(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Rows of ``encode_byte_tokens`` with the text that their ids stand for as ``decoded``."""
    shared = _shared_encoder(encoded.sparkSession, tokenizer_path)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared()
        for batch in batches:
            texts = pa.array([encoder.decode(ids or ()) for ids in batch.column("ids").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, encoded.withColumn("decoded", F.lit("")).schema)


def byte_token_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every text and return digests: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    ``ids_sha256`` is of the ids as little-endian 32-bit integers.  Both steps
    run in one task, so no ids travel.
    """
    shared = _shared_encoder(documents.sparkSession, tokenizer_path)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared()
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in slices(batches, "text"):
            found = encoder.encode(pc.fill_null(batch.column("text"), ""))
            texts = [sha(encoder.decode(np.frombuffer(ids, "<u4").tolist()).encode()) for ids in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(ids) // 4 for ids in found], pa.int64()),
                 pa.array(map(sha, found), pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = documents.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")
