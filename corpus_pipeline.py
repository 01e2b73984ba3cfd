"""Prepare a corpus for language-model training, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, tables_dir)``
and returns the documents it keeps, with their columns unchanged; the last one
returns their SentencePiece ids.  ``run`` writes every stage's result to the
shared folder and reads it back for the next.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlake.llm import language, mixing, pieces, simhash, toxicity
from tweetlake.llm.jobs import PIECE_MODEL
from tweetlake.session import scratch_folder

#: At least this share of the n-grams of a text in a known language are known, and how unlikely a text may be under that.
KNOWN_SHARE, UNLIKELY = 0.2, 1e-4


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language: those without a letter, and those with too few n-grams of any known language.

    How few are too few depends on the evidence: the chance that a text with
    ``KNOWN_SHARE`` known n-grams has so few among so many must be below
    ``UNLIKELY``.  So a short text stays, and so does a long one in a known
    language, whatever else it holds.  Repeated rows stay or go together.
    """
    model = language.train_language_filter(docs)
    found = language.with_language(docs, model)
    share, n = F.col("coverage"), F.octet_length("row.text")
    surprise = F.when(share > 0, share * F.log(share / KNOWN_SHARE)).otherwise(0.0) + F.when(
        share < 1, (1 - share) * F.log((1 - share) / (1 - KNOWN_SHARE))).otherwise(0.0)
    foreign = (share < KNOWN_SHARE) & (n * surprise > -math.log(UNLIKELY))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & ~foreign).select("row.*")


def not_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = toxicity.with_toxicity(docs, toxicity.train_toxicity(docs, labels))
    return scored.where(F.col("score") < 0.7).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints differ in at most 4 bits."""
    return simhash.one_of_each_group(docs, shingle_words=4, max_bits=4)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a document comes as often as the mix takes it."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, source`` and the text's SentencePiece ids with the byte span of each."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return pieces.encode_pieces(docs, model).select("row.doc_id", "row.source", "ids", "begins", "ends")


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near-duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = scratch_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
