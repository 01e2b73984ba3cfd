"""Language identification with bit-sliced Bloom filters over n-grams.

Training gathers the byte n-grams of all labelled texts; those of a language
are its profile.  All profiles share one
table of bit masks with one bit per language: an n-gram sets its languages'
bits at a few hashed slots, and the AND of those slots is the set of all
languages that contain it (with a few false positives, at a known rate).
Quotes and wrong labels bring n-grams of one language into another's texts, so
a second filter holds each n-gram only for the languages that it is typical
of.  A text's language is the one that most of its n-grams are typical of once
each count is corrected for that rate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetlake.llm.text import flat_bytes, slices

#: Bytes in an n-gram.
GRAM = 4
#: Slots of the filter for each profile entry, and hash functions.
SLOTS_PER_GRAM, HASHES = 32, 2
#: An n-gram is typical of a language if it is at least this frequent there, compared with where it is most frequent.
TYPICAL = 0.2
UNDETERMINED = "und"

_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: ASCII bytes that are not letters count as a blank.
_BLANK_OUT = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], "u1")
_CHUNK = 1 << 20


def _prepared(text: str) -> Column:
    """Lower-cased text with a blank on either side, as bytes, so that words at the ends look like others."""
    return F.concat(F.lit(" "), F.lower(F.col(text)), F.lit("  ")).cast("binary")


def _grams(flat: np.ndarray, start: int, stop: int) -> np.ndarray:
    """The n-grams that begin at positions ``start`` to ``stop`` of ``flat``, packed into integers."""
    part = _BLANK_OUT[flat[start : stop + GRAM - 1]].astype("u4")
    n = len(part) - GRAM + 1
    packed = part[:n].copy()
    for i in range(1, GRAM):
        packed = (packed << 8) | part[i : i + n]
    return packed


def _chunks(flat: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(start, n-grams, valid)`` for successive stretches; an n-gram across two texts is not valid."""
    last = max(0, len(flat) - GRAM + 1)
    crossing = (offsets[1:-1, None] - np.arange(1, GRAM)).ravel()
    for start in range(0, last, _CHUNK):
        grams = _grams(flat, start, min(start + _CHUNK, last))
        valid = np.ones(len(grams), bool)
        here = crossing[(crossing >= start) & (crossing < start + len(grams))]
        valid[here - start] = False
        yield start, grams, valid


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        names = batch.column("lang").dictionary_encode()
        codes = names.indices.to_numpy(zero_copy_only=False)
        for code, lang in enumerate(names.dictionary.to_pylist()):
            flat, offsets = flat_bytes(batch.column("text").filter(pa.array(codes == code)))
            for _, grams, valid in _chunks(flat, offsets):
                found, counts = np.unique(grams[valid], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.astype("i8")), pa.array(counts.astype("i8"))],
                    ["lang", "gram", "n"])


@dataclass
class LanguageFilter:
    """Bit masks by slot; ``false_rate`` is each language's rate of false positives.

    ``typical`` is the filter of the n-grams that are typical of each language.
    """

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray
    typical: LanguageFilter | None = None

    @classmethod
    def build(cls, profiles: dict[str, np.ndarray]) -> LanguageFilter:
        """Set each language's bit at the slots of its n-grams."""
        languages = sorted(profiles, key=lambda x: x.encode())
        width = max(1, -(-len(languages) // 64))
        longest = max([1, *map(len, profiles.values())])
        slots = np.zeros((width, 1 << int(longest * SLOTS_PER_GRAM - 1).bit_length()), "u8")
        full = np.zeros(len(languages))
        for i, lang in enumerate(languages):
            at = np.unique(np.concatenate([*cls._places(profiles[lang], slots.shape[1]), []]).astype("i8"))
            slots[i // 64, at] |= np.uint64(1 << (i % 64))
            full[i] = len(at) / slots.shape[1]
        if len(languages) <= 8:
            slots = slots.astype("u1")
        return cls(languages, slots, full**HASHES)

    @staticmethod
    def _places(grams: np.ndarray, n: int) -> list[np.ndarray]:
        shift = np.uint64(64 - (n.bit_length() - 1))
        wide = grams.astype("u8")
        return [((wide * np.uint64(odd)) >> shift).astype("i8") for odd in _ODD[:HASHES]]

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram the mask, in 64-bit words, of all languages containing it."""
        first, *more = self._places(grams, self.slots.shape[1])
        masks = self.slots[:, first]
        for at in more:
            masks &= self.slots[:, at]
        return masks

    def coverage(self, flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Share of each text's n-grams that each language contains, corrected for false positives."""
        counts = np.zeros((len(offsets) - 1, len(self.languages)))
        for start, grams, valid in _chunks(flat, offsets):
            masks = self.containing(grams)
            masks[:, ~valid] = 0
            lo = np.clip(offsets[:-1] - start, 0, len(grams))
            hi = np.clip(offsets[1:] - start, 0, len(grams))
            for i in range(len(self.languages)):
                bits = (masks[i // 64] >> masks.dtype.type(i % 64)) & masks.dtype.type(1)
                total = np.concatenate([[0], np.cumsum(bits, dtype="i4")])
                counts[:, i] += total[hi] - total[lo]
        n = np.maximum(np.diff(offsets) - GRAM + 1, 1)[:, None]
        return np.clip((counts / n - self.false_rate) / (1 - self.false_rate), 0, 1)


def train_language_filter(labelled: DataFrame) -> LanguageFilter:
    """Learn from every row of ``labelled`` (``text, lang``) that has both.

    Only the distinct n-grams of each language come to the driver.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select(_prepared("text").alias("text"), "lang")
    grams = (known.mapInArrow(_count_grams, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    rate = grams["n"] / grams.groupby("lang")["n"].transform("sum")
    grams["typical"] = rate >= TYPICAL * rate.groupby(grams["gram"]).transform("max")
    profiles = dict(list(grams.groupby("lang")))
    model = LanguageFilter.build({lang: own["gram"].to_numpy() for lang, own in profiles.items()})
    model.typical = LanguageFilter.build({lang: own["gram"][own["typical"]].to_numpy() for lang, own in profiles.items()})
    return model


def with_language(documents: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """Every row of ``documents`` as the struct ``row``, with ``lang_pred``, ``score`` and ``coverage``.

    ``lang_pred`` is ``und`` for a text that is null or holds no letter, or
    if the model knows no language.  ``coverage`` is the share of n-grams that
the predicted language contains; ``score`` is its part of the typical
    n-grams of all languages together.  Ties go to the first language by code point.
    """

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in slices(batches, "text"):
            flat, offsets = flat_bytes(batch.column("text"))
            contained, shares = model.coverage(flat, offsets), model.typical.coverage(flat, offsets)
            known = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool) & (len(model.languages) > 0)
            contained, shares = (np.column_stack([x, np.zeros(len(x))]) for x in (contained, shares))
            best = np.where(known, shares[:, :-1].argmax(1) if len(model.languages) else 0, -1)
            cover, share = (x[np.arange(len(best)), best] for x in (contained, shares))
            score = np.where(known, np.where(share > 0, share / np.maximum(shares.sum(1), 1e-12), 1 / len(names)), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names[best], pa.string()), pa.array(score), pa.array(cover)],
                ["row", "lang_pred", "score", "coverage"])

    rows = documents.select(
        F.struct("*").alias("row"), _prepared(text).alias("text"),
        F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    schema = rows.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("coverage")).schema
    return rows.mapInArrow(predict, schema)
