"""A stored word index over tweet texts, and searches ranked by relevance.

The index is a folder of tables:

* ``postings``: which document holds which word how often, by groups of words;
* ``documents``: tweet id, text and length of every document;
* ``totals``: number of documents and words.

A search opens the groups of its words, whose rows are sorted by word, and
reads those words' postings alone.  Their number says in how many documents a
word occurs.  Only the texts of the hits are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlake.functions.text import lower_words
from tweetlake.session import bounded_broadcast, cut_lineage

#: Word groups, each a folder of the postings.
GROUPS = 64
#: How fast repetitions of a word stop counting, and how much longer documents need them (BM25).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def _group(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(GROUPS)).cast("int")


def write_word_index(tweets: DataFrame, path: str) -> None:
    """Index the distinct pairs of tweet id and text at ``path``, a new folder; null texts are left out."""
    spark = tweets.sparkSession
    documents = tweets.where("text IS NOT NULL").select("tweet_id", "text").distinct()
    key = F.md5(F.concat(F.coalesce(F.col("tweet_id").cast("string"), F.lit("")), F.lit(":"), F.col("text")))
    words = lower_words(F.col("text"))
    documents.select(key.alias("document"), "tweet_id", "text", F.size(words).alias("n_words")).write.parquet(f"{path}/documents")
    stored = spark.read.parquet(f"{path}/documents")
    # A document's words are counted where it lies; nothing needs to be brought together but the groups.
    counts = F.transform(F.array_distinct("words"), lambda w: F.struct(
        w.alias("word"), F.size(F.filter("words", lambda v: v == w)).alias("uses")))
    postings = stored.select("document", "n_words", words.alias("words")).select("document", "n_words", F.explode(counts).alias("p"))
    postings = postings.select(_group(F.col("p.word")).alias("word_group"), "p.word", "document", "p.uses", "n_words")
    # A group with a very frequent word is still split over several tasks.
    (postings.hint("rebalance", "word_group").sortWithinPartitions("word_group", "word")
     .write.partitionBy("word_group").parquet(f"{path}/postings"))
    stored.agg(F.count(F.lit(1)).alias("n_documents"), F.coalesce(F.sum("n_words"), F.lit(0)).alias("n_words")).write.parquet(f"{path}/totals")


def ranked_search(spark: SparkSession, path: str, words: list[str]) -> DataFrame:
    """Documents with at least one of ``words``, scored by relevance (BM25): ``tweet_id, text, score``.

    Words are compared in lower case; naming one twice changes nothing.
    """
    asked = spark.createDataFrame([(w,) for w in words], "word string").select(F.lower("word").alias("word")).distinct()
    asked = [(r.word, r.g) for r in asked.select("word", _group(F.col("word")).alias("g")).collect()]
    totals = spark.read.parquet(f"{path}/totals").head()
    postings = spark.read.parquet(f"{path}/postings") if totals.n_words else spark.createDataFrame(
        [], "word string, document string, uses int, n_words int, word_group int")
    found = postings.where(F.col("word_group").isin([g for _, g in asked]) & F.col("word").isin([w for w, _ in asked]))
    holders = F.broadcast(found.groupBy("word").agg(F.count(F.lit(1)).alias("n")))  # One row for each word asked.
    rarity = F.log(1 + (totals.n_documents - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("n_words") * totals.n_documents / max(totals.n_words, 1)
    weight = rarity * (SATURATION + 1) * F.col("uses") / (F.col("uses") + SATURATION * length)
    hits = cut_lineage(found.join(holders, "word").groupBy("document").agg(F.sum(weight).alias("score")))
    return spark.read.parquet(f"{path}/documents").join(bounded_broadcast(hits), "document").select("tweet_id", "text", "score")
