"""Toxicity by compression distance with two zstandard dictionaries.

One dictionary is trained on the passages that set toxic texts apart, the
other on ordinary text.  A window of text (a word, or a piece of a very long
one) that compresses clearly better with the toxic dictionary than with the
ordinary one counts as a hit.  How often ordinary and toxic texts have hits
is measured on labelled texts that the dictionaries have not seen, and the
same texts calibrate the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetlake.llm.text import Memo, slices

#: Labelled texts of each label that training reads at most, the characters it reads of one, and in how many
#: stretches, spread evenly, it reads a longer text.
SAMPLE_PER_LABEL, SAMPLE_CHARS, STRETCHES = 4_000, 50_000, 100
#: Bytes of the toxic and of the ordinary dictionary.
TOXIC_DICTIONARY, ORDINARY_DICTIONARY = 8 << 10, 32 << 10
#: Candidates for the share of a window, in percent, that the toxic dictionary must save to make it a hit.
SAVINGS = range(30, 75, 5)
#: Longest window in bytes.
WINDOW = 64
LEVEL = 7
#: Each window is compressed between two fixed phrases.  Both dictionaries hold the first, so that a
#: block's fixed costs fall on it; neither holds the second, without which the last bytes of a block,
#: where the compressor looks for no matches, would be the window's own.
_LEAD, _TAIL = b"~0123456789~", b"|9876543210|"
_EDGE = b".,;:!?\"'()[]"
_LONG = re.compile(rb"(?s).{1,%d}" % WINDOW)
#: Length of the n-grams that tell toxic words, how much more frequent they must be, and the evidence for it.
_GRAM, RATIO, EVIDENCE = 5, 15, 12


def _windows(text: bytes | None) -> list[bytes]:
    words = (text or b"").lower().split()
    if any(len(w) > WINDOW for w in words):
        words = [part for w in words for part in _LONG.findall(w)]
    return words


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)


def _dictionary(frequency: Counter, size: int) -> bytes:
    """The most frequent words that fit, the most frequent last, where references to them are shortest."""
    words = [w for w, _ in sorted(frequency.items(), key=lambda x: (-x[1], x[0]))[: size // 2]]
    content = b" ".join([b"", *words[::-1], b""])[-size:] + _LEAD
    return content + b" " * 8


@dataclass
class ToxicityModel:
    """Two dictionaries, the rates of hits per window in toxic and ordinary texts, and the calibration."""

    toxic: bytes
    ordinary: bytes
    least_saving: int = 1
    toxic_rate: float = 0.0
    ordinary_rate: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def savings(self) -> Memo:
        """A memo from window to what the toxic dictionary saves over the ordinary one, in percent of the window."""
        if not self.toxic:
            return Memo(lambda window: 0)
        toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)

        def saved(text: bytes) -> int:
            block = _LEAD + text + _TAIL
            return len(ordinary.compress(block)) - len(toxic.compress(block))

        always = saved(b"")

        def saving(window: bytes) -> int:
            text = b" " + window.strip(_EDGE) + b" "
            return 100 * (saved(text) - always) // len(text)

        return Memo(saving)

    def evidence(self, n_hits: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
        """Log ratio of how likely so many hits are in a toxic and in an ordinary text."""
        ratio = np.log(self.toxic_rate / self.ordinary_rate)
        return np.clip(n_hits * ratio - n_windows * (self.toxic_rate - self.ordinary_rate), -20, 20)

    def score(self, n_hits: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
        """0 to 1, higher: more likely toxic; 0 throughout for a model that saw no toxic text."""
        if not self.toxic:
            return np.zeros(len(n_hits))
        z = self.slope * self.evidence(n_hits, n_windows) + self.shift
        return 1 / (1 + np.exp(-z))


def _grams(word: bytes) -> set[bytes]:
    """The n-grams of a word with its edges, and the word itself."""
    word = b" " + word.strip(_EDGE) + b" "
    return {word, *(word[i : i + _GRAM] for i in range(len(word) - _GRAM + 1))}


def _telling_words(toxic: Counter, ordinary: Counter, n_toxic: int, n_ordinary: int) -> Counter:
    """The words of toxic texts with an n-gram that sets toxic texts apart, and how many texts have them.

    Both counters say in how many texts a word occurs.  N-grams, not words,
    are compared, so that inflected forms support each other.  An n-gram tells
    if it is ``RATIO`` times as frequent in toxic texts and the difference is
    no accident (``EVIDENCE``, a log likelihood ratio).
    """
    grams_toxic, grams_ordinary = Counter(), Counter()
    for words, grams in ((toxic, grams_toxic), (ordinary, grams_ordinary)):
        for word, n in words.items():
            for gram in _grams(word):
                grams[gram] += n
    expected = n_toxic / (n_toxic + n_ordinary)
    telling = set()
    for gram, n in grams_toxic.items():
        m = grams_ordinary[gram]
        ratio = (n / n_toxic) / ((m + 0.5) / n_ordinary)
        evidence = n * log(n / (n + m) / expected) + (m * log(m / (n + m) / (1 - expected)) if m else 0)
        if ratio >= RATIO and evidence >= EVIDENCE:
            telling.add(gram)
    return Counter({
        w: n for w, n in toxic.items()
        if not telling.isdisjoint(_grams(w)) and n / n_toxic >= RATIO * ordinary[w] / n_ordinary
    })


def _text_frequency(texts: Sequence[list[bytes]]) -> Counter:
    """In how many texts each word occurs, without punctuation at its ends."""
    bare, counts = Memo(lambda w: w.strip(_EDGE)), Counter()
    for words in texts:
        counts.update(set(map(bare.__getitem__, words)))
    return counts


def learn(texts: Sequence[bytes], labels: Sequence[int]) -> ToxicityModel:
    """Train the dictionaries on two thirds of the texts and calibrate them on the rest."""
    windows, labels = [_windows(t) for t in texts], np.asarray(labels, "i8")
    held = np.arange(len(texts)) % 3 == 2
    toxic, ordinary = ([w for w, h, x in zip(windows, held, labels) if x == label and not h] for label in (1, 0))
    if not toxic or not ordinary:
        return ToxicityModel(b"", b"")
    usual = _text_frequency(ordinary)
    telling = _telling_words(_text_frequency(toxic), usual, len(toxic), len(ordinary))
    if not telling:
        return ToxicityModel(b"", b"")
    # Ordinary words that resemble toxic ones belong in the ordinary dictionary, however rare they are.
    telling_grams = set().union(*map(_grams, telling))
    alike = Counter({w: n for w, n in usual.items() if len(_grams(w) & telling_grams) >= 3})
    ordinary_words = _dictionary(alike, ORDINARY_DICTIONARY // 2) + _dictionary(usual, ORDINARY_DICTIONARY // 2)
    model = ToxicityModel(_dictionary(telling, TOXIC_DICTIONARY), ordinary_words)

    savings = model.savings()
    held_out = held if len(set(labels[held])) == 2 else np.ones(len(texts), bool)
    saved = [np.fromiter(map(savings.__getitem__, w), "i8", len(w)) for w, h in zip(windows, held_out) if h]
    n_windows, y = np.array([len(x) for x in saved], float), labels[held_out]
    best = np.inf
    for least in SAVINGS:
        n_hits = np.array([(x >= least).sum() for x in saved], float)
        # Some labels are wrong, so the toxic rate is that of the toxic texts that have hits at all.
        marked = (y == 1) & (n_hits > 0)
        ordinary_rate = (n_hits[y == 0].sum() + 0.5) / (n_windows[y == 0].sum() + 1000)
        toxic_rate = max((n_hits[marked].sum() + 0.1) / (n_windows[marked].sum() + 10), 2 * ordinary_rate)
        trial = replace(model, least_saving=least, toxic_rate=toxic_rate, ordinary_rate=ordinary_rate)
        trial.slope, trial.shift = _calibrate(trial.evidence(n_hits, n_windows), y)
        p = np.where(y == 1, *(lambda s: (s, 1 - s))(trial.score(n_hits, n_windows)))
        loss = -np.log(np.maximum(p, 1e-9)).mean()
        if loss < best:
            best, chosen = loss, trial
    return chosen


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the labels, slightly pulled towards slope 1."""
    w, design = np.array([1.0, 0.0]), np.column_stack([x, np.ones(len(x))])
    for i in range(60):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (p - y) + np.array([w[0] - 1, 0.01 * w[1]])
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + np.diag([1.0, 0.01]), gradient)
        w -= np.clip(step, -(limit := 2 * 0.9**i), limit)
    return float(max(w[0], 1e-3)), float(w[1])


def draw_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, toxic`` of at most ``SAMPLE_PER_LABEL`` ids of each label, those with the smallest hashes."""
    marked = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .withColumn("draw", F.xxhash64("doc_id")))
    ordinary, toxic = (marked.where(F.col("toxic") == x).orderBy("draw", "doc_id").limit(SAMPLE_PER_LABEL) for x in (0, 1))
    return ordinary.union(toxic).select("doc_id", "toxic")


def _stretches(text: str) -> Column:
    """A text of up to ``SAMPLE_CHARS`` characters whole, of a longer one as many, from all its parts."""
    size = SAMPLE_CHARS // STRETCHES
    start = lambda i: (F.lit(1) + i * (F.length(text) - size) / (STRETCHES - 1)).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.lit(STRETCHES - 1)), lambda i: F.substring(F.col(text), start(i), F.lit(size)))
    return F.when(F.length(text) <= SAMPLE_CHARS, F.col(text)).otherwise(F.array_join(parts, " "))


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample of the labelled documents.

    ``labels`` has ``doc_id, toxic``; rows with a null in either are ignored,
    and an id with both labels counts as toxic.  At most ``SAMPLE_PER_LABEL``
    documents of each label come to the driver, which ones depends on their
    ids alone, and of each at most ``SAMPLE_CHARS`` characters.
    """
    sample = (documents.where(F.col("text").isNotNull()).select("doc_id", _stretches("text").cast("binary").alias("text"))
              .join(F.broadcast(draw_labels(labels)), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
              .toArrow().sort_by([("doc_id", "ascending")]))
    return learn(sample["text"].to_pylist(), sample["toxic"].to_pylist())


def with_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Every row of ``documents`` as the struct ``row``, with ``score``, ``n_hits`` and ``n_windows``.

    A null text scores like an empty one.
    """

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings, least = model.savings(), model.least_saving
        hits = Memo(lambda window: int(savings.compute(window) >= least))
        for batch in slices(batches, "text"):
            n_hits, n_windows = [], []
            for value in batch.column("text"):
                windows = _windows(value.as_py())
                n_windows.append(len(windows))
                n_hits.append(sum(map(hits.__getitem__, windows)))
            score = model.score(np.array(n_hits, float), np.array(n_windows, float))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(score), pa.array(n_hits, pa.int64()), pa.array(n_windows, pa.int64())],
                ["row", "score", "n_hits", "n_windows"])

    rows = documents.select(F.struct("*").alias("row"), F.col(text).cast("binary").alias("text"))
    schema = rows.select("row", F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("n_hits"),
                         F.lit(0).cast("long").alias("n_windows")).schema
    return rows.mapInArrow(rate, schema)
