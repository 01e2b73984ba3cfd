"""The corpus operators applied to a folder of tables, with their production parameters.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
that folder and returns one row per document, page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlake.llm import (
    binary_codes, byte_tokens, kdtree, language, mixing, pieces, ppm, simhash, tokens, toxicity, vector_codes, warc,
)
from tweetlake.llm.text import fold
from tweetlake.session import scratch_folder

PIECE_MODEL, WORD_TOKENIZER, BYTE_TOKENIZER = "piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of at least 0.9: ``vec_id, n_links, component_id, kept``."""
    return binary_codes.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.9)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding: ``query_id, rank, vec_id, score``.

    Components are scaled by 64 and rounded down to whole numbers first.
    Vectors with a null or non-finite component take no part.
    """
    whole = lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x.cast("double") * 64))
    points = _table(spark, tables_dir, "embeddings").select("vec_id", F.transform("embedding", whole).alias("point"))
    return kdtree.top_inner_products(points, points.where(F.col("vec_id") % 20 == 0), k=20)


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text encoded into SentencePiece ids and decoded again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    return pieces.round_trip_digests(_table(spark, tables_dir, "documents"), _tokenizer(PIECE_MODEL))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    Learns from the labels of two folds in three; ``held_out`` marks the third.
    """
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where(fold("doc_id", 3) != 1)
    model = toxicity.train_toxicity(documents, labels)
    scored = toxicity.with_toxicity(documents.withColumn("held_out", fold("doc_id", 3) == 1), model)
    return scored.select("row.doc_id", "row.held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text's token ids, written to files and read back: ``doc_id, start, n_tokens, ids_crc32``."""
    path = scratch_folder(spark, "tokens")
    tokens.write_tokens(_table(spark, tables_dir, "documents"), _tokenizer(WORD_TOKENIZER), path, end_id=1)
    return tokens.token_checksums(tokens.read_tokens(spark, path))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document: ``doc_id, size, source_size, target, taken``."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score``.

    Learns from the languages given for three folds in four; ``held_out`` marks the fourth.
    """
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train_language_filter(documents.where(fold("doc_id", 4) != 2))
    held_out = documents.select("doc_id", "text", (fold("doc_id", 4) == 2).alias("held_out"))
    found = language.with_language(held_out, model)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate documents by SimHash: ``doc_id, fingerprint, component_id``."""
    return simhash.simhash_groups(_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    folder = scratch_folder(spark, "warc")
    index = warc.write_archives(_table(spark, tables_dir, "pages"), folder, date="2024-01-01T00:00:00Z")
    return warc.read_archives(index, folder, with_payload=False).drop("url")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every text by a word and a byte model.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  The models learn from nine folds in ten; ``held_out`` marks the tenth.
    """
    held_out = fold("doc_id", 10) == 0
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("learned"))
    scored = ppm.score_texts(documents, training="learned")
    return scored.select("row.doc_id", "row.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_codes_and_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as four bytes: ``vec_id, code, error, label_error, codebooks_sha256``.

    Components are scaled by 1024 and rounded down to whole numbers first.
    Vectors with a null or non-finite component are left out.
    """
    embeddings = _table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    points = vector_codes.whole_vectors(embeddings, scale=1024).drop("embedding")
    books = vector_codes.learn_codebooks(points, parts=4, n_entries=256, rounds=4)
    coded = vector_codes.with_label_error(vector_codes.encode_vectors(points, books))
    in_hex = F.array_join(F.transform("code", lambda n: F.lpad(F.lower(F.hex(n)), 2, "0")), "")
    return coded.select("vec_id", in_hex.alias("code"), "error", "label_error",
                        F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))


def byte_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text encoded into byte-level BPE ids and decoded again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    return byte_tokens.byte_token_digests(_table(spark, tables_dir, "documents"), _tokenizer(BYTE_TOKENIZER))
