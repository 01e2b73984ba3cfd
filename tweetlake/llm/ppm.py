"""Language-model scores by prediction by partial matching (PPM) over bytes.

Spark counts, over all training texts, how often each byte follows the
``ORDER`` bytes before it.  From these counts follow those of all shorter
contexts.  A byte is predicted from its longest known context; if that
context has never been followed by it, an escape is paid and the next shorter
context decides, with the bytes that the longer one knew excluded.  The code
lengths of a text's bytes add up to its log probability.

No count is left out, so the model grows with the training texts and stays in
Spark tables.  Tasks hold only the frequent part of it; the rest meets the
texts in joins.

Texts are scored as the word model beside it sees them: words in lower case
(A-Z), joined by single blanks, and an end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlake.llm.text import flat_bytes, slices
from tweetlake.session import cut_lineage, discard_scratch, scratch_folder

#: Bytes of the longest context; with the next byte they fit one long.
ORDER = 6
#: Every task holds the words that make up this share of the training data, so at most 1 / share of them, and
#: so many of the continuations that the scored texts use most.  Others are joined; scores are the same.
SHARE, HELD_GRAMS = 1e-6, 4_000_000
#: Contexts that end in the same bytes, so many, are modelled together.
ENDING = 3
#: Stands for the end of a text, and for what precedes it; no UTF-8 text holds this byte.
_END = b"\xff"
_CHUNK = 1 << 20
#: Text that is counted at once, in bytes, and the distinct continuations that a task gathers before it passes them on.
_COUNTED, _GATHERED = 8 << 20, 6_000_000


def _canonical(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Word lists of a text column, and the words joined by blanks."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
    return words, pc.binary_join(words, " ")


def _grams(joined: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``ORDER`` bytes and the next one, packed, for every byte of every text and its end; and the texts' offsets."""
    before = _END * ORDER
    flat, at = flat_bytes(pc.binary_join_element_wise(before, joined.cast(pa.binary()), _END, b""))
    packed = np.zeros(max(0, len(flat) - ORDER), "i8")
    for i in range(ORDER + 1):
        packed <<= 8
        packed |= flat[i : i + len(packed)]
    inside = np.ones(len(flat), bool)
    inside[(at[:-1, None] + np.arange(ORDER)).ravel()] = False
    return packed[inside[ORDER:]], at - ORDER * np.arange(len(at))


def _added_up(counted: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """One sorted table of grams and counts from several; counts of the same gram are added."""
    grams, *counts = (np.concatenate(column) for column in zip(*counted))
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[first], *(np.add.reduceat(c[order], first) if len(first) else c for c in counts)


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``gram, n, uses`` of texts that are ``learned``, ``scored`` or both."""
    gathered, last = [], 0

    def passed_on() -> Iterator[pa.RecordBatch]:
        columns = _added_up(gathered)
        for start in range(0, len(columns[0]), _CHUNK):
            yield pa.RecordBatch.from_arrays([pa.array(c[start : start + _CHUNK]) for c in columns], ["gram", "n", "uses"])
        gathered.clear()

    for batch in slices(batches, "text", _COUNTED):
        for learned in (True, False):
            for scored in (True, False):
                wanted = pc.and_(pc.equal(batch.column("learned"), learned), pc.equal(batch.column("scored"), scored))
                texts = batch.column("text").filter(wanted)
                if len(texts):
                    found, counts = np.unique(_grams(_canonical(texts)[1])[0], return_counts=True)
                    gathered.append((found, counts * learned, counts * scored))
        if sum(len(g) for g, *_ in gathered) > last + _GATHERED:
            gathered[:] = [_added_up(gathered)]
            last = len(gathered[0][0])
            if last > _GATHERED // 2:
                yield from passed_on()
                last = 0
    if gathered:
        yield from passed_on()


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = _canonical(batch.column("text"))[0].flatten()
        found = words.filter(pc.not_equal(words, "")).value_counts()
        yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])


@dataclass
class ContextTrie:
    """For each context length: continuations (context and byte, packed and sorted) with their counts."""

    keys: list[np.ndarray]
    counts: list[np.ndarray]

    def __post_init__(self):
        self.contexts, self.totals, self.kinds, self.excluded = [], [], [], []
        for k, (keys, counts) in enumerate(zip(self.keys, self.counts)):
            contexts, first = np.unique(keys >> 8, return_index=True)
            self.contexts.append(contexts)
            self.totals.append(np.add.reduceat(counts, first) if len(first) else counts)
            self.kinds.append(np.diff(np.append(first, len(keys))))
            if k:
                # How often the next shorter context continues with the bytes that this one knows.
                shorter = self.counts[k - 1][np.searchsorted(self.keys[k - 1], keys & ((1 << 8 * k) - 1))]
                self.excluded.append(np.add.reduceat(shorter, first) if len(first) else shorter)
            else:
                self.excluded.append(self.totals[0])

    def log10_probability(self, grams: np.ndarray) -> np.ndarray:
        """Of the last byte of each packed gram after the bytes before it."""
        result = np.zeros(len(grams))
        open_ = np.arange(len(grams))
        gone, gone_kinds = np.zeros(len(grams), "i8"), np.zeros(len(grams), "i8")
        for k in range(len(self.keys) - 1, -1, -1):
            keys = grams[open_] & ((1 << 8 * (k + 1)) - 1)
            at, known = _find(self.contexts[k], keys >> 8)
            place, seen = _find(self.keys[k], keys)
            if not len(self.keys[k]):
                continue
            total, kinds = self.totals[k][at] - gone[open_], self.kinds[k][at] - gone_kinds[open_]
            weight = np.maximum(total + kinds, 1)
            # Escaping weighs as much as the kinds of bytes that can follow; without any left it is certain.
            step = np.where(seen, self.counts[k][place], np.where(total > 0, np.maximum(kinds, 1), weight)) / weight
            result[open_] += np.where(known, np.log10(step), 0)
            gone[open_] = np.where(known, self.excluded[k][at], gone[open_])
            gone_kinds[open_] = np.where(known, self.kinds[k][at], gone_kinds[open_])
            open_ = open_[~seen]
        result[open_] -= np.log10(np.maximum(256 - gone_kinds[open_], 1))
        return result


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in ``sorted_keys``, and whether it does."""
    if not len(sorted_keys):
        return np.zeros(len(keys), "i8"), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def _levels(grams: np.ndarray, counts: np.ndarray, lengths: Iterable[int]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """A ``ContextTrie``'s keys and counts for contexts of these lengths."""
    keys, sums = [], []
    for k in lengths:
        shorter = grams & ((1 << 8 * (k + 1)) - 1)
        order = np.argsort(shorter, kind="stable")
        shorter = shorter[order]
        first = np.flatnonzero(np.diff(shorter, prepend=-1))
        keys.append(shorter[first])
        sums.append(np.add.reduceat(counts[order], first) if len(first) else counts[:0])
    return keys, sums


def _whole_endings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches sorted by ``ending`` to tables of about ``_CHUNK`` rows that hold all rows of their endings."""
    held, rows, last = [], 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        endings = batch.column("ending").to_numpy()
        cut = int(np.searchsorted(endings, endings[-1]))
        if rows + cut >= _CHUNK and (cut or last != endings[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, rows, batch = [], 0, batch.slice(cut)
        held.append(batch)
        rows, last = rows + batch.num_rows, endings[-1]
    if held:
        yield pa.Table.from_batches(held)


def count_continuations(documents: DataFrame, training: DataFrame | str) -> DataFrame:
    """``gram, n, uses``: how often each context and next byte occur in the training texts and in the documents."""
    if isinstance(training, str):
        texts = documents.select("text", F.coalesce(training, F.lit(False)).alias("learned"), F.lit(True).alias("scored"))
    else:
        marked = lambda frame, learned: frame.select("text", F.lit(learned).alias("learned"), F.lit(not learned).alias("scored"))
        texts = marked(documents, False).union(marked(training, True))
    counted = texts.mapInArrow(_count_grams, "gram long, n long, uses long")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def _least_uses(grams: DataFrame) -> int:
    """From so many uses on, at most ``HELD_GRAMS`` continuations are used as often."""
    size = F.floor(F.log2("uses") * 8)
    held, least = 0, 0
    for row in grams.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("n"), F.min("uses").alias("uses"), F.max("uses").alias("most")).orderBy(F.desc("size")).collect():
        held += row.n
        if held > HELD_GRAMS:
            return least or row.most + 1
        least = row.uses
    return 0


def _written(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """``df`` as a table in the shared folder, and where it lies."""
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder), folder


def continuation_logs(counted: DataFrame) -> DataFrame:
    """``gram, uses, log``: the log10 probability of every gram of ``counted`` (``gram, n, uses``) that has uses.

    A context of at least ``ENDING`` bytes shares its ending with all that is
    known of it, so each ending is modelled on its own.  Shorter contexts have
    at most ``256 ** ENDING`` continuations, which every task gets.
    """
    key = F.col("gram").bitwiseAND(F.lit((1 << 8 * ENDING) - 1))
    short = counted.where("n > 0").groupBy(key.alias("key")).agg(F.sum("n").alias("n")).toArrow()
    short = counted.sparkSession.sparkContext.broadcast(_levels(short["key"].to_numpy(), short["n"].to_numpy(), range(ENDING)))

    def model(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short_keys, short_counts = short.value
        for rows in _whole_endings(batches):
            grams, n, uses = (rows[c].to_numpy() for c in ("gram", "n", "uses"))
            keys, counts = _levels(grams[n > 0], n[n > 0], range(ENDING, ORDER + 1))
            grams, uses = grams[uses > 0], uses[uses > 0]
            logs = ContextTrie(short_keys + keys, short_counts + counts).log10_probability(grams)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(uses), pa.array(logs)], ["gram", "uses", "log"])

    ending = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * ENDING) - 1))
    together = counted.withColumn("ending", ending).repartition("ending").sortWithinPartitions("ending")
    return together.mapInArrow(model, "gram long, uses long, log double")


def score_texts(documents: DataFrame, training: DataFrame | str) -> DataFrame:
    """Score every row of ``documents`` (``text`` and others) with models of the texts in ``training``.

    ``training`` may also name a boolean column of ``documents`` that marks the
    texts to learn from; each text is then read once for both.

    Returns the row as the struct ``row`` and: ``n_tokens`` (words and an
    end), ``n_known`` (tokens that occur in the training texts),
    ``train_tokens`` (all their tokens), ``base_score`` (log10 probability by
    word frequencies, each with 0.1 added) and ``score`` (by the byte model).
    A null text counts as empty and consists of an end.
    """
    spark = documents.sparkSession
    counted, counts_folder = _written(count_continuations(documents, training), "continuations")
    grams, _ = _written(continuation_logs(counted), "continuation-logs")
    discard_scratch(spark, counts_folder)
    if isinstance(training, str):
        training = documents.where(training)
    least_uses = _least_uses(grams)
    frequent = grams.where(F.col("uses") >= least_uses).select("gram", "log").toArrow().sort_by("gram")
    frequent = spark.sparkContext.broadcast((frequent["gram"].to_numpy(), np.append(frequent["log"].to_numpy(), 0.0)))
    vocabulary = cut_lineage(training.select("text").mapInArrow(_count_words, "word string, n long")
                             .groupBy("word").agg(F.sum("n").alias("n")))
    n_texts = training.count()
    words = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("kinds")).head()
    n_tokens, kinds = words.n + n_texts, words.kinds + (n_texts > 0)
    weight = float(np.log10(n_tokens + 0.1 * (kinds + 1)))
    common = vocabulary.where(F.col("n") >= n_tokens * SHARE).toArrow()
    common = spark.sparkContext.broadcast((common["word"].combine_chunks(), np.append(np.log10(common["n"].to_numpy() + 0.1), 0.0)))
    end = float(np.log10(n_texts + 0.1))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (usual_grams, gram_logs), (usual, logs) = frequent.value, common.value
        row_number = TaskContext.get().partitionId() << 33
        for batch in slices(batches, "text", _CHUNK):
            lists, joined = _canonical(batch.column("text"))
            packed, at = _grams(joined)
            distinct, back = np.unique(packed, return_inverse=True)
            found, held = _find(usual_grams, distinct)
            sums = np.concatenate([[0], np.cumsum(gram_logs[np.where(held, found, -1)][back])])
            other = ~held[back]
            other_ends = np.concatenate([[0], np.cumsum(other)])[at]
            flat = lists.flatten()
            owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
            flat, owner = flat.filter(pa.array(real)), owner[real]
            coded = flat.dictionary_encode()
            place = pc.fill_null(pc.index_in(coded.dictionary, value_set=usual), len(usual)).to_numpy()[coded.indices.to_numpy()]
            rare = place == len(usual)
            total = lambda weights=None: np.bincount(owner, weights, len(lists))
            rare_ends = np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=len(lists)))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row_number + np.arange(len(lists))), batch.column("row"),
                 pa.array(total() + 1), pa.array((total(~rare)).astype("i8") + (n_texts > 0)),
                 pa.array(total(logs[place]) + end), pa.array(sums[at[1:]] - sums[at[:-1]]),
                 pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), flat.filter(pa.array(rare))),
                 pa.ListArray.from_arrays(pa.array(other_ends, pa.int32()), pa.array(packed[other]))],
                ["row_number", "row", "n_tokens", "n_known", "logs", "score", "rare", "rare_grams"])
            row_number += len(lists)

    rows = documents.select(F.struct(*[c for c in documents.columns if c != "text"]).alias("row"), "text")
    zero, real = F.lit(0).cast("long"), F.lit(0.0)
    schema = rows.select(zero.alias("row_number"), "row", zero.alias("n_tokens"), zero.alias("n_known"), real.alias("logs"),
                         real.alias("score"), F.array().cast("array<string>").alias("rare"),
                         F.array().cast("array<long>").alias("rare_grams")).schema
    scored = cut_lineage(rows.mapInArrow(score, schema))
    rare_scores = (scored.select("row_number", F.explode("rare_grams").alias("gram"))
                   .join(grams.where(F.col("uses") < least_uses), "gram")
                   .groupBy("row_number").agg(F.sum("log").alias("rare_score")))
    # Rare words are too many to send to every task: they meet their counts in a join.  A text without any
    # keeps a row under a key of its own, which no word equals as it starts with a blank.
    alone = F.array(F.concat(F.lit(" "), F.col("row_number").cast("string")))
    each = scored.withColumn("word", F.explode(F.when(F.size("rare") > 0, F.col("rare")).otherwise(alone))).drop("rare", "rare_grams")
    counts = vocabulary.where(F.col("n") < n_tokens * SHARE)
    log_count = F.when(F.col("word").startswith(" "), 0.0).otherwise(F.log10(F.coalesce("n", F.lit(0)) + 0.1))
    return (
        each.join(counts, "word", "left")
        .groupBy("row_number", "row", "n_tokens", "n_known", "logs", "score")
        .agg(F.sum(log_count).alias("rare_logs"), F.count("n").alias("rare_known"))
        .join(rare_scores, "row_number", "left")
        .select("row", "n_tokens", (F.col("n_known") + F.col("rare_known")).alias("n_known"),
                F.lit(n_tokens).cast("long").alias("train_tokens"),
                (F.col("logs") + F.col("rare_logs") - F.col("n_tokens") * F.lit(weight)).alias("base_score"),
                (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))
    )
