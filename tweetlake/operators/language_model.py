"""Filling in missing tweet languages from labelled tweets.

Two signals, both learned with joins and aggregations:

* the author's usual language: the most frequent label among the author's
  labelled tweets (authors mostly keep one language);
* a multinomial naive Bayes over lower-cased words, with add-one smoothing,
  for tweets whose author has no labelled tweet.

Scoring joins each target word with the per-word statistics; only languages
that share a word with the tweet are scored, so there is no cross product.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlake.functions.text import lower_words
from tweetlake.operators.normalize import stored_among
from tweetlake.session import bounded_broadcast, cut_lineage

UNKNOWN_LANGUAGE = "und"


@dataclass
class LanguageModel:
    author_language: DataFrame  # user_id, a_language
    word_scores: DataFrame  # word, language, log_count
    language_scores: DataFrame  # language, base, per_word
    fallback: str | None  # the most common label, for tweets with no known signal


def labelled_tweets(df: DataFrame) -> DataFrame:
    """Rows with a usable label: language present and not ``und``, text present."""
    return df.where(F.col("language").isNotNull() & (F.col("language") != UNKNOWN_LANGUAGE)
                    & F.col("text").isNotNull())


def unlabelled_tweets(df: DataFrame) -> DataFrame:
    """One row per tweet id whose rows all lack a language and that has text: ``tweet_id, user_id, text``.

    Only rows without a language are grouped; of the others just the ids are
    read, to drop tweets that another extraction labels.
    """
    bare = cut_lineage(
        df.where(F.col("tweet_id").isNotNull() & F.col("language").isNull()).groupBy("tweet_id")
        .agg(F.max("text").alias("text"), F.max("user_id").alias("user_id")).where(F.col("text").isNotNull())
    )
    labelled = stored_among(df.where(F.col("language").isNotNull()), bare)
    return bare.join(labelled, "tweet_id", "left_anti").select("tweet_id", "user_id", "text")


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn author languages and word statistics from labelled rows."""
    per_author = labelled.where(F.col("user_id").isNotNull()).groupBy("user_id", "language").agg(
        F.count(F.lit(1)).alias("n")
    )
    author = per_author.groupBy("user_id").agg(
        F.max(F.struct(F.col("n"), (-F.hash("language")).alias("h"), F.col("language"))).alias("b")
    ).select("user_id", F.col("b.language").alias("a_language"))

    tokens = labelled.select("language", F.explode(lower_words(F.col("text"))).alias("word"))
    # Word counts feed three statistics; checkpointing them tokenises the corpus once.
    word_counts = cut_lineage(tokens.groupBy("word", "language").agg(F.count(F.lit(1)).alias("c")))
    word_scores = word_counts.select("word", "language", F.log1p(F.col("c")).alias("log_count"))

    vocab = word_counts.select("word").distinct().count()
    words_per_lang = word_counts.groupBy("language").agg(F.sum("c").alias("n_words"))
    docs = cut_lineage(labelled.groupBy("language").agg(F.count(F.lit(1)).alias("n_docs")))
    top = docs.orderBy(F.col("n_docs").desc(), F.col("language")).first()
    total_docs = docs.agg(F.sum("n_docs")).first()[0] or 0
    lang = docs.join(words_per_lang, "language", "left").select(
        "language",
        (F.log(F.col("n_docs")) - F.log(F.lit(max(total_docs, 1)))).alias("base"),
        (-F.log(F.coalesce(F.col("n_words"), F.lit(0)) + F.lit(vocab))).alias("per_word"),
    )
    return LanguageModel(author, word_scores, lang, top["language"] if top else None)


def predict_language(model: LanguageModel, targets: DataFrame) -> DataFrame:
    """``tweet_id, language`` for every target ``(tweet_id, user_id, text)``; words count where the author tells nothing."""
    targets = targets.join(model.author_language, "user_id", "left")
    by_text = targets.where(F.col("a_language").isNull())
    toks = by_text.select("tweet_id", F.explode(lower_words(F.col("text"))).alias("word"))
    n_tokens = by_text.select("tweet_id", F.size(lower_words(F.col("text"))).alias("n_tokens"))
    lang = bounded_broadcast(model.language_scores)
    seen = toks.join(model.word_scores, "word").groupBy("tweet_id", "language").agg(
        F.sum("log_count").alias("s")
    )
    scored = seen.join(n_tokens, "tweet_id").join(lang, "language").select(
        "tweet_id", "language",
        (F.col("s") + F.col("base") + F.col("n_tokens") * F.col("per_word")).alias("score"),
    )
    text_pick = scored.groupBy("tweet_id").agg(
        F.max(F.struct(F.col("score"), F.col("language"))).alias("b")
    ).select("tweet_id", F.col("b.language").alias("t_language"))
    joined = targets.select("tweet_id", "a_language").join(text_pick, "tweet_id", "left")
    fallback = F.lit(model.fallback).cast("string")
    return joined.select(
        "tweet_id",
        F.coalesce(F.col("a_language"), F.col("t_language"), fallback).alias("language"),
    )


def infer_missing_language(df: DataFrame) -> DataFrame:
    """A language for every tweet stored without one, learned from all labelled rows."""
    model = fit_language_model(labelled_tweets(df))
    return predict_language(model, unlabelled_tweets(df))


def holdout_accuracy(df: DataFrame, holdout_percent: int = 20) -> float:
    """Accuracy on labelled tweets held out by a hash of tweet_id, training on the rest."""
    labelled = labelled_tweets(df).where(F.col("tweet_id").isNotNull())
    bucket = F.pmod(F.xxhash64("tweet_id"), F.lit(100))
    train = labelled.where(bucket >= holdout_percent)
    test = labelled.where(bucket < holdout_percent)
    truth = test.groupBy("tweet_id").agg(
        F.max("language").alias("truth"), F.max("text").alias("text"),
        F.max("user_id").alias("user_id"),
    )
    pred = predict_language(fit_language_model(train), truth.select("tweet_id", "user_id", "text"))
    scored = truth.join(pred, "tweet_id").agg(
        F.avg((F.col("truth") == F.col("language")).cast("double")).alias("acc")
    )
    return float(scored.first()["acc"] or 0.0)
