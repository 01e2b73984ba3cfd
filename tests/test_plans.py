"""Physical plans: filters and column pruning reach the scan, limits are top-k, no Python or cross products."""

import contextlib
import io
import os

import pytest

from tweetlake.jobs import reads, tables


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_interval_report_pushes_filter_and_prunes(spark, folder):
    text = plan(reads.language_frequency(spark, folder))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text
    assert "ReadSchema: struct<created_at:timestamp,language:string>" in text
    assert "partial_count(language" in text


def test_lookup_is_top_k_with_pushed_equality(spark, folder):
    text = plan(reads.tweets_by_language(spark, folder))
    assert "TakeOrderedAndProject" in text
    assert "EqualTo(language,en)" in text
    assert "ReadSchema: struct<username:string,tweet_id:bigint,text:string,language:string>" in text


def test_like_search_pushes_substring_filters(spark, folder):
    text = plan(reads.search_like(spark, folder))
    assert "StringContains(username,ukraine)" in text and "StringContains(text,ukraine)" in text


def test_random_pick_is_top_one(spark, folder):
    assert "TakeOrderedAndProject" in plan(reads.random_tweet(spark, folder))


@pytest.mark.parametrize("name", [
    "language_frequency", "location_frequency", "daily_language_frequency", "tweets_by_language",
    "tweets_by_username", "tweets_by_location", "search_like", "search_regex", "by_location_interval",
    "random_language_tweet", "user_timeline", "hashtag_frequency", "search_word_frequency",
    "search_vagueness", "approx_top_hashtags", "approx_retweet_quantiles",
])
def test_read_jobs_stay_in_the_jvm(spark, folder, name):
    text = plan(getattr(reads, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


@pytest.mark.parametrize("name", ["returning_users", "new_users", "new_tweets", "latest_user_profiles",
                                  "update_language_catalog", "hashtag_table", "conform_raw_columns"])
def test_table_jobs_stay_in_the_jvm(spark, folder, name):
    text = plan(getattr(tables, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_new_tweets_reduces_before_the_anti_join(spark, folder):
    text = plan(tables.new_tweets(spark, folder))
    # The batch was reduced and checkpointed; the final plan only reads the stored ids.
    assert "landing_records" not in text
    assert "ReadSchema: struct<tweet_id:bigint>" in text


def test_scattered_partitioned_writes_are_rebalanced(spark, folder):
    from tweetlake.plans import warehouse

    rows = warehouse.with_partition(reads.tweet_rows(spark, folder))
    text = plan(warehouse.clustered(rows))
    assert "RebalancePartitions" in text or "REBALANCE_PARTITIONS_BY_COL" in text
