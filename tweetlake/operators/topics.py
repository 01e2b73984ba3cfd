"""Topics of the archive, learned from the words that tweets share.

A tweet is short, so it is taken to have one topic, which decides how likely
its words are.  Learning alternates between giving every tweet the topic under
which its words are most likely and counting the words of each topic anew.  It
starts from anchors: frequent words that keep different company.

Only the vocabulary, whose size is a parameter, ever leaves the executors.
The texts are shuffled once, to find every tweet's latest.  From then on a
tweet is one row that lists its words by their places in the vocabulary.  A
round reads these rows where they lie and moves nothing but each task's
counts.  Log probabilities are whole millionths, whose sums do not depend on
their order, so equal tweets give equal topics in every run.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlake.functions.text import lower_words
from tweetlake.session import discard_scratch, scratch_folder

#: Words in more than this share of the tweets, or in fewer tweets than this, tell nothing of a topic.
COMMON, RARE = 0.1, 3
#: Frequent words among which anchors are chosen.
CANDIDATES = 300

#: Gives the topic of every tweet of a batch, from all their words in a row and the place where each tweet's words start.
Choice = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _tweet_words(tweets: DataFrame) -> DataFrame:
    """``tweet_id, words``: the distinct words of every tweet's latest text."""
    latest = tweets.where("tweet_id IS NOT NULL").groupBy("tweet_id").agg(F.max(F.struct("extracted_at", "text"))["text"].alias("text"))
    return latest.select("tweet_id", F.array_distinct(lower_words(F.coalesce("text", F.lit("")))).alias("words"))


def _with_places(tweet_words: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``tweet_id, words``: each tweet's words that are in the vocabulary, as places in it."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.string())
        for batch in batches:
            words = batch.column("words")
            places = pc.index_in(words.flatten().cast(pa.string()), value_set=known)
            kept = np.concatenate([[0], np.cumsum(places.is_valid().to_numpy(zero_copy_only=False))])
            ends = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])
            listed = pa.ListArray.from_arrays(pa.array(kept[ends], pa.int32()), places.drop_null())
            yield pa.RecordBatch.from_arrays([batch.column("tweet_id"), listed], ["tweet_id", "words"])

    return tweet_words.mapInArrow(look_up, "tweet_id long, words array<int>")


def _told(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of a batch in a row, the number of words of each tweet, and where those of each tweet that has any start."""
    lengths = batch.column("words").value_lengths().to_numpy()
    return batch.column("words").flatten().to_numpy(), lengths, (np.cumsum(lengths) - lengths)[lengths > 0]


def _company(uses: DataFrame, n: int) -> list[list[int]]:
    """How many tweets have both of two words, for the first ``n`` words of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros((n, n), "i8")
        for batch in batches:
            words, lengths, _ = _told(batch)
            tweet = np.repeat(np.arange(len(lengths)), lengths)
            has = np.zeros((len(lengths), n), "f4")
            has[tweet[words < n], words[words < n]] = 1
            together += (has.T @ has).astype("i8")
        a, b = together.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(together[a, b])], ["a", "b", "n"])

    company = [[0] * n for _ in range(n)]
    for r in uses.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).collect():
        company[r.a][r.b] = r.n
    return company


def _anchors(words: list[str], company: list[list[int]], n_topics: int) -> list[int]:
    """Places of frequent words whose companions differ most from those of the words chosen before."""
    norm = [math.sqrt(sum(n * n for n in c)) for c in company]
    alike = [0.0] * len(words)
    chosen: list[int] = []
    by_name = sorted(range(len(words)), key=words.__getitem__)
    while len(chosen) < min(n_topics, len(words)):
        best = max((w for w in by_name if w not in chosen), key=lambda w: (1 - alike[w]) * math.sqrt(company[w][w]))
        chosen.append(best)
        for w, c in enumerate(company):
            shared = sum(n * m for n, m in zip(c, company[best]))
            alike[w] = max(alike[w], shared / (norm[w] * norm[best]))
    return chosen


def _by_anchor(anchors: list[int], n_words: int) -> Choice:
    """The topic of a tweet's first anchor; past the last topic if it has none."""
    topic = np.full(n_words, len(anchors))
    topic[anchors] = np.arange(len(anchors))
    return lambda words, starts: np.minimum.reduceat(topic[words], starts)


def _by_likelihood(counts: np.ndarray) -> Choice:
    """The topic under which a tweet's words are most likely, the first of equals; ``counts`` has the uses of words by topic."""
    totals = [int(n) + 0.1 * len(counts) for n in counts.sum(0)]
    logs = [np.array([round(1e6 * math.log((n + 0.1) / total)) for n in column.tolist()]) for column, total in zip(counts.T, totals)]
    return lambda words, starts: np.argmax([np.add.reduceat(of_topic[words], starts) for of_topic in logs], axis=0)


def _count_words(uses: DataFrame, choice: Choice, n_words: int, n_topics: int) -> np.ndarray:
    """In how many tweets of each topic every word is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_words * (n_topics + 1), "i8")
        for batch in batches:
            words, lengths, starts = _told(batch)
            if len(words):
                topics = np.repeat(choice(words, starts), lengths[lengths > 0])
                counts += np.bincount(topics * n_words + words, minlength=len(counts))
        used = counts[: n_words * n_topics].nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["use", "n"])

    counts = np.zeros(n_words * n_topics, "i8")
    for r in uses.mapInArrow(count, "use long, n long").groupBy("use").agg(F.sum("n").alias("n")).collect():
        counts[r.use] = r.n
    return counts.reshape(n_topics, n_words).T


def _assigned(uses: DataFrame, choice: Choice) -> DataFrame:
    """``tweet_id, topic``: null for a tweet without any word of the vocabulary."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, lengths, starts = _told(batch)
            topics = np.zeros(len(lengths), "i4")
            if len(words):
                topics[lengths > 0] = choice(words, starts)
            yield pa.RecordBatch.from_arrays([batch.column("tweet_id"), pa.array(topics, mask=lengths == 0)], ["tweet_id", "topic"])

    return uses.mapInArrow(assign, "tweet_id long, topic int")


def discover_topics(tweets: DataFrame, n_topics: int = 12, vocabulary: int = 3000, rounds: int = 15) -> DataFrame:
    """The main topic of every tweet: ``tweet_id, topic, topic_words``.

    Topics are numbered from 1 for the largest; ``topic_words`` are the ten
    words that stand out most in it.  A tweet without any telling word gets
    the largest topic, as nothing speaks for another.
    """
    spark = tweets.sparkSession
    texts, places = scratch_folder(spark, "tweet-words"), scratch_folder(spark, "word-places")
    _tweet_words(tweets).write.parquet(texts)
    tweet_words = spark.read.schema("tweet_id long, words array<string>").parquet(texts)
    most = tweet_words.count() * COMMON
    kept = (tweet_words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n").between(RARE, max(most, RARE))).orderBy(F.desc("n"), "word").limit(vocabulary).collect())
    if not kept:
        return tweet_words.select("tweet_id", F.lit(1).alias("topic"), F.lit("").alias("topic_words"))
    words = [r.word for r in kept]
    _with_places(tweet_words, words).write.parquet(places)
    discard_scratch(spark, texts)
    uses = spark.read.schema("tweet_id long, words array<int>").parquet(places)

    candidates = words[:CANDIDATES]
    anchors = _anchors(candidates, _company(uses, len(candidates)), n_topics)
    choice, counts, previous = _by_anchor(anchors, len(words)), np.zeros((len(words), len(anchors)), "i8"), None
    for _ in range(rounds):
        counts = _count_words(uses, choice, len(words), len(anchors))
        if previous is not None and np.array_equal(counts, previous):
            break
        previous, choice = counts, _by_likelihood(counts)

    topics = _assigned(uses, choice)
    members = {r.topic: r.n for r in topics.where("topic IS NOT NULL").groupBy("topic").agg(F.count(F.lit(1)).alias("n")).collect()}
    ranked = sorted(members, key=lambda t: (-members[t], t))
    telling = lambda t: sorted((i for i in range(len(words)) if counts[i, t]), key=lambda i: (-int(counts[i, t]) ** 2 / kept[i].n, words[i]))[:10]
    named = spark.createDataFrame([(t, i + 1, " ".join(words[w] for w in telling(t))) for i, t in enumerate(ranked)], "topic int, number int, topic_words string")
    return (topics.withColumn("topic", F.coalesce("topic", F.lit(ranked[0])))
            .join(F.broadcast(named), "topic").select("tweet_id", F.col("number").alias("topic"), "topic_words"))
