"""Queries without reference SQL, checked against the plain-Python statements in ``brute``."""

import os
from collections import Counter

import pytest

from tests import brute
from tests.oracle import normalise
from tweetlake.jobs import reads, tables
from tweetlake.operators import language_model

SCALES = ["sf0.01", "odd"]


def _folder(data_root, scale):
    return os.path.join(data_root, scale)


def _collect(df):
    return normalise(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_hashtag_table(spark, data_root, scale):
    d = _folder(data_root, scale)
    got = _collect(tables.hashtag_table(spark, d))
    assert got == normalise(brute.hashtag_table(brute.rows(d, "tweet_rows")).elements())


@pytest.mark.parametrize("scale", SCALES)
def test_hashtag_frequency(spark, data_root, scale):
    d = _folder(data_root, scale)
    got = _collect(reads.hashtag_frequency(spark, d))
    assert got == normalise(brute.hashtag_frequency(brute.rows(d, "tweet_rows")).items())


@pytest.mark.parametrize("scale", SCALES)
def test_search_word_frequency(spark, data_root, scale):
    d = _folder(data_root, scale)
    got = _collect(reads.search_word_frequency(spark, d))
    want = brute.search_word_frequency(brute.rows(d, "tweet_rows"), reads.PATTERN)
    assert got == normalise(want.items())


@pytest.mark.parametrize("scale", SCALES)
def test_search_vagueness(spark, data_root, scale):
    d = _folder(data_root, scale)
    got = _collect(reads.search_vagueness(spark, d))
    want = brute.search_vagueness(brute.rows(d, "tweet_rows"), reads.PATTERN)
    assert got == normalise(want.elements())


@pytest.mark.parametrize("scale", SCALES)
def test_clean_locations(spark, data_root, scale):
    d = _folder(data_root, scale)
    got = _collect(reads.clean_locations(spark, d))
    want = brute.clean_locations(brute.rows(d, "tweet_rows"), brute.rows(d, "country_aliases"))
    assert got == normalise(want.items())
    located = sum(1 for r in brute.rows(d, "tweet_rows") if r["location"] is not None)
    assert sum(v for (_, v), n in got.items() for _ in range(n)) == located


@pytest.mark.parametrize("scale", SCALES)
def test_conform_and_rejects(spark, data_root, scale):
    d = _folder(data_root, scale)
    records = brute.rows(d, "landing_records")
    want = Counter()
    want_rejects = set()
    for rec, out in brute.landing_conversion(records):
        ok = brute.accepted(out)
        want[(rec["file_path"], rec["line_no"], *[out[c] for c in brute.WIDE], ok)] += 1
        if not ok:
            want_rejects.add((rec["file_path"], rec["line_no"]))
    assert _collect(tables.conform_raw_columns(spark, d)) == normalise(want.elements())
    rejects = tables.landing_reject_rows(spark, d).collect()
    assert {(r["file_path"], r["line_no"]) for r in rejects} == want_rejects
    assert len(rejects) == len(want_rejects)
    assert all(r["reason"] for r in rejects)


@pytest.mark.parametrize("scale", SCALES)
def test_new_tweets(spark, data_root, scale):
    d = _folder(data_root, scale)
    want = brute.new_tweets(brute.rows(d, "landing_records"), brute.rows(d, "tweet_rows"))
    assert _collect(tables.new_tweets(spark, d)) == normalise(want.elements())


@pytest.mark.parametrize("scale", SCALES)
def test_apply_user_changes(spark, data_root, scale):
    d = _folder(data_root, scale)
    users = brute.rows(d, "user_profiles")
    want = brute.apply_user_changes(users, brute.rows(d, "profile_changes"))
    cols = list(users[0].keys())
    got = _collect(tables.apply_user_changes(spark, d))
    assert got == normalise(tuple(r[c] for c in cols) for r in want)


@pytest.mark.parametrize("scale", SCALES)
def test_username_identity_groups(spark, data_root, scale):
    d = _folder(data_root, scale)
    want = brute.identity_groups(brute.rows(d, "tweet_rows"), brute.rows(d, "user_profiles"))
    assert _collect(tables.username_identity_groups(spark, d)) == normalise(want.elements())


@pytest.mark.parametrize("scale", SCALES)
def test_user_timeline(spark, data_root, scale):
    d = _folder(data_root, scale)
    ids = {u["user_id"] for u in brute.rows(d, "user_profiles") if u["username"] == reads.USERNAME}
    rows = []
    for r in brute.rows(d, "tweet_rows"):
        if r["user_id"] in ids:
            tags = brute.parse_tags(r["hashtags"])
            rows.append((r["tweet_id"], r["user_id"], r["username"], r["text"],
                         None if tags is None else tuple(t for t, _, _ in tags), r["created_at"]))
    got = reads.user_timeline(spark, d).collect()
    assert len(got) == min(len(rows), 1000)
    assert normalise(tuple(r) for r in got) <= normalise(rows)


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_reports(spark, data_root, scale):
    d = _folder(data_root, scale)
    tweets = brute.rows(d, "tweet_rows")
    authors = {}
    for r in tweets:
        authors.setdefault(r["language"], set())
        if r["user_id"] is not None:
            authors[r["language"]].add(r["user_id"])
    got = {r["language"]: r["authors"] for r in reads.approx_distinct_authors_per_language(spark, d).collect()}
    assert set(got) == set(authors)
    for lang, ids in authors.items():
        assert abs(got[lang] - len(ids)) <= 0.05 * len(ids)

    values = {}
    for r in tweets:
        if r["language"] is not None and r["retweet_count"] is not None:
            values.setdefault(r["language"], []).append(r["retweet_count"])
    got_q = {r["language"]: r for r in reads.approx_retweet_quantiles(spark, d).collect()}
    assert set(got_q) == set(values)
    for lang, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = next(v for v in vals if sum(x <= v for x in vals) >= q * n)
            rank = sum(x <= got_q[lang][col] for x in vals)
            assert abs(rank - sum(x <= exact for x in vals)) <= 0.01 * n + 1e-9

    counts = brute.hashtag_frequency(tweets, None, None)
    total = sum(counts.values())
    top = reads.approx_top_hashtags(spark, d).collect()
    assert len(top) <= 20
    for r in top:
        assert abs(r["frequency"] - counts[r["tag"]]) <= 0.001 * total
    ranked = sorted(counts.values(), reverse=True)
    cutoff = ranked[19] if len(ranked) >= 20 else 0
    listed = {r["tag"] for r in top}
    for tag, c in counts.items():
        if c > cutoff + 0.002 * total:
            assert tag in listed


def test_language_model_accuracy(spark, data_root):
    d = _folder(data_root, "sf0.01")
    df = reads.tweet_rows(spark, d)
    assert language_model.holdout_accuracy(df, holdout_percent=20) >= 0.70


@pytest.mark.parametrize("scale", SCALES)
def test_infer_missing_language_covers_targets(spark, data_root, scale):
    d = _folder(data_root, scale)
    tweets = brute.rows(d, "tweet_rows")
    per_id = {}
    for r in tweets:
        e = per_id.setdefault(r["tweet_id"], [False, False])
        e[0] |= r["language"] is not None
        e[1] |= r["text"] is not None
    targets = {t for t, (has_lang, has_text) in per_id.items() if not has_lang and has_text}
    labels = {r["language"] for r in tweets if r["language"] not in (None, "und")}
    got = reads.infer_missing_language(spark, d).collect()
    assert {r["tweet_id"] for r in got} == targets and len(got) == len(targets)
    assert all(r["language"] in labels for r in got)


@pytest.mark.parametrize("scale", SCALES)
def test_random_picks_are_candidates(spark, data_root, scale):
    d = _folder(data_root, scale)
    tweets = brute.rows(d, "tweet_rows")
    pick = reads.random_tweet(spark, d).collect()
    assert len(pick) == 1
    assert (pick[0]["id"], pick[0]["text"], pick[0]["user"]) in {
        (r["tweet_id"], r["text"], r["username"]) for r in tweets}
    lang = reads.random_by_language(spark, d).collect()
    assert len(lang) == 1 and lang[0]["language"] == "en"
    interval = reads.random_by_interval(spark, d).collect()
    in_range = [r for r in tweets if brute.in_interval(r["created_at"], brute.START, brute.END)]
    assert len(interval) == (1 if in_range else 0)
    if in_range:
        assert interval[0]["tweet_id"] in {r["tweet_id"] for r in in_range}
    mixed = reads.random_language_tweet(spark, d).collect()
    langs = {r["language"] for r in in_range if r["language"] is not None}
    assert len(mixed) == (1 if langs else 0)
    if langs:
        assert mixed[0]["language"] in langs


@pytest.mark.parametrize("scale", SCALES)
def test_search_report_sections_agree_with_the_parts(spark, data_root, scale):
    d = _folder(data_root, scale)
    rows = reads.search_report(spark, d).collect()
    by = {}
    for r in rows:
        by.setdefault(r["section"], []).append(r)
    hits = [(r["tweet_id"], r["user_id"], r["text"], r["posted_time"], r["language"]) for r in by.get("hit", [])]
    assert {tuple(r) for r in reads.search_regex(spark, d).collect()} <= set(hits)
    langs = {(r["language"], r["frequency"]) for r in by.get("language", [])}
    assert langs == {tuple(r) for r in reads.search_languages(spark, d).collect()}
    words = brute.search_word_frequency(brute.rows(d, "tweet_rows"), reads.PATTERN)
    listed = [(r["word"], r["frequency"]) for r in by.get("word", [])]
    assert dict(listed) == dict(words) and len(listed) == len(words)
    summary = by["summary"][0]
    assert summary["frequency"] == len(hits)
    assert summary["frequency"] == sum(brute.search_vagueness(brute.rows(d, "tweet_rows"), reads.PATTERN).values())
