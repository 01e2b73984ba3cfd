"""Edge cases on small frames built here, including odd rows (nulls, repeats, blanks)."""

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import T0, admin_rows, request_rows, wide_rows
from tweetlake.plans.changes import apply_requests
from tweetlake.plans.warehouse import create_wide_table, read_wide_table
from tweetlake.functions.hashtags import parse_hashtags
from tweetlake.functions.ids import derived_tweet_id
from tweetlake.operators import changes, lookup, normalize, places, reports, sampling

# Made-up credentials for the tests: not real digests of anything.
DIGEST = "a" * 64
WRONG = "b" * 64


def test_limits(spark):
    df = wide_rows(spark, [{"tweet_id": i, "language": "en", "username": "u"} for i in range(1, 1203)])
    assert lookup.by_language(df, "en").count() == 1000
    assert lookup.by_language(df, "en", limit=-1).count() == 1000
    assert lookup.by_language(df, "en", limit=0).count() == 0
    got = lookup.by_language(df, "en", limit=2).collect()
    assert [r["id"] for r in got] == [1, 2]


def test_like_terms(spark):
    df = wide_rows(spark, [{"tweet_id": 1, "location": "Russia"}, {"tweet_id": 2, "location": "USA"},
                           {"tweet_id": 3, "location": None}, {"tweet_id": 4, "location": "axb"}])
    assert [r["id"] for r in lookup.by_location(df, "us").collect()] == [1]
    assert [r["id"] for r in lookup.by_location(df, "a_b").collect()] == [4]
    assert lookup.by_location(df, "").count() == 3
    # A backslash has no special meaning.
    assert lookup.by_location(df, "a\\b").count() == 0


def test_search_like_nulls_and_both_columns(spark):
    df = wide_rows(spark, [
        {"tweet_id": 1, "username": "ukraine_fan", "text": None},
        {"tweet_id": 2, "username": "ukraine_fan", "text": "ukraine today"},
        {"tweet_id": 3, "username": "x", "text": "Ukraine"},
    ])
    assert sorted(r["id"] for r in lookup.search_like(df, "ukraine").collect()) == [1, 2]


def test_regex_folds_unicode_and_dot_matches_cr(spark):
    df = wide_rows(spark, [{"tweet_id": 1, "text": "ЖИТЕЛІ КИЇВ"}, {"tweet_id": 2, "text": "a\rb"},
                           {"tweet_id": 3, "text": None}])
    assert [r["tweet_id"] for r in lookup.search_regex(df, "київ").collect()] == [1]
    assert [r["tweet_id"] for r in lookup.search_regex(df, "a.b").collect()] == [2]


def test_interval_bounds(spark):
    rows = [{"tweet_id": 1, "created_at": T0}, {"tweet_id": 2, "created_at": T0 + dt.timedelta(days=1)},
            {"tweet_id": 3, "created_at": T0 + dt.timedelta(days=1, seconds=1)},
            {"tweet_id": 4, "created_at": None}]
    df = wide_rows(spark, rows)
    got = lookup.by_interval(df, "20240225000000", "20240226000000").collect()
    assert sorted(r["tweet_id"] for r in got) == [1, 2]
    assert lookup.by_interval(df, "20240226000000", "20240225000000").count() == 0
    with pytest.raises(ValueError):
        lookup.by_interval(df, "2024-99", "20240226000000")


def test_null_language_group(spark):
    df = wide_rows(spark, [{"tweet_id": i, "created_at": T0, "language": None} for i in range(3)]
                   + [{"tweet_id": 9, "created_at": T0, "language": "en"}])
    got = {r["language"]: r["frequency"]
           for r in reports.language_frequency(df, "20240225000000", "20240226000000").collect()}
    assert got == {None: 0, "en": 1}


def test_seeded_pick_survives_repartitioning(spark):
    rows = [{"tweet_id": i, "row_id": i, "text": f"t{i}", "username": "u"} for i in range(50)]
    one = sampling.random_tweet(wide_rows(spark, rows, 1), seed=7).collect()
    eight = sampling.random_tweet(wide_rows(spark, rows, 8), seed=7).collect()
    assert one == eight and len(one) == 1
    assert sampling.random_tweet(wide_rows(spark, []), seed=7).count() == 0


def test_new_users_against_known_sets(spark):
    batch = wide_rows(spark, [{"tweet_id": i, "user_id": i, "username": f"u{i}"} for i in (1, 2, 3)])
    for known, expected in (([], {1, 2, 3}), ([1], {2, 3}), ([1, 2], {3})):
        users = spark.createDataFrame([(k,) for k in known], "user_id bigint")
        assert {r["user_id"] for r in normalize.new_users(batch, users).collect()} == expected


def test_hashtag_forms(spark):
    vals = ["[{'text': 'Ukraine', 'indices': [1, 8]}]",
            '[{"text": "peace", "indices": [2, 7]}, {"text": "Peace", "indices": [8, 13]}]',
            "[]", "#junk", None, "[{'text': 'x'", "{'text': 'a', 'indices': [1, 2]}"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "tweet_id bigint, hashtags string")
    got = {r["tweet_id"]: r["p"] for r in df.select("tweet_id", parse_hashtags(F.col("hashtags")).alias("p")).collect()}
    assert [e["text"] for e in got[0]] == ["Ukraine"]
    assert [e["text"] for e in got[1]] == ["peace", "Peace"]
    assert got[2] == []
    assert got[3] is None and got[4] is None and got[5] is None and got[6] is None


def test_country_mapping(spark):
    df = wide_rows(spark, [{"tweet_id": i, "location": loc} for i, loc in enumerate(
        ["Lagos, Nigeria", "Niger", " germany ", "planet earth", None, "New York, USA"])])
    aliases = spark.createDataFrame(
        [("nigeria", "Nigeria"), ("niger", "Niger"), ("germany", "Germany"), ("new york", "United States"),
         ("york", "United Kingdom"), ("usa", "United States")], "alias string, country string")
    got = {r["country"]: r["frequency"] for r in places.clean_locations(df, aliases).collect()}
    assert got == {"Nigeria": 1, "Niger": 1, "Germany": 1, None: 1, "United States": 1}


def test_derived_id_matches_md5(spark):
    df = spark.createDataFrame([("req-1",), ("запит",)], "r string")
    got = [r[0] for r in df.select(derived_tweet_id(F.col("r"))).collect()]
    for rid, value in zip(["req-1", "запит"], got):
        h = int(hashlib.md5(rid.encode("utf-8")).hexdigest()[:15], 16)
        assert value == 100000 + h % (10**18 - 99999)


def test_requests_validate_authorise_apply(spark, tmp_path):
    admins = admin_rows(spark, [(1, "ops", DIGEST), (1, "ops", DIGEST), (2, "guest", None)])
    stored = wide_rows(spark, [{"tweet_id": 50, "username": "a", "text": "x"},
                               {"tweet_id": 50, "username": "a", "text": "x"},
                               {"tweet_id": 60, "username": "b", "text": "y"}])
    reqs = request_rows(spark, [
        {"request_id": "r1", "seq": 1, "op": "add", "principal": "ops", "credential_digest": DIGEST,
         "username": "n", "text": "hello"},
        {"request_id": "r1", "seq": 1, "op": "add", "principal": "ops", "credential_digest": DIGEST,
         "username": "n", "text": "hello"},
        {"request_id": "r2", "seq": 2, "op": "add", "principal": "ops", "credential_digest": DIGEST,
         "username": "n", "text": ""},
        {"request_id": "r3", "seq": 3, "op": "delete", "principal": "ops", "credential_digest": WRONG,
         "tweet_id": "60"},
        {"request_id": "r4", "seq": 4, "op": "delete", "principal": "ops", "credential_digest": DIGEST,
         "tweet_id": " 50 "},
        {"request_id": "r5", "seq": 5, "op": "update", "principal": "ops", "credential_digest": DIGEST,
         "tweet_id": "60", "text": "new", "language": ""},
        {"request_id": "r6", "seq": 6, "op": "purge", "principal": "ops", "credential_digest": DIGEST},
        {"request_id": "r7", "seq": 7, "op": "delete", "principal": "guest", "credential_digest": None,
         "tweet_id": "111"},
    ])
    path = str(tmp_path / "wide")
    create_wide_table(stored, path)
    st = {r["request_id"]: r["status"] for r in apply_requests(spark, path, reqs, admins).collect()}
    assert st == {"r1": "applied", "r2": "invalid", "r3": "unauthorized", "r4": "applied",
                  "r5": "applied", "r6": "invalid", "r7": "invalid"}
    rows = read_wide_table(spark, path).collect()
    assert len(rows) == 2
    by_id = {r["tweet_id"]: r for r in rows}
    assert 50 not in by_id
    assert by_id[60]["text"] == "new" and by_id[60]["language"] == "" and by_id[60]["username"] == "b"
    added = [r for r in rows if r["tweet_id"] not in (50, 60)]
    assert len(added) == 1 and added[0]["username"] == "n"
    assert all(added[0][c] is None for c in ("user_id", "created_at", "language", "location"))
    auth = changes.authorize_requests(reqs, admins)
    assert auth.count() == reqs.count()


def test_user_upsert_cases(spark):
    users = spark.createDataFrame([
        (1, None, "alice", "desc", 1, 1, 1, dt.datetime(2024, 2, 1)),
        (2, None, "bob", None, 1, 1, 1, dt.datetime(2024, 2, 1)),
        (3, None, "carol", "c", 1, 1, 1, dt.datetime(2024, 2, 1)),
        (4, None, "dan", "d", 1, 1, 1, dt.datetime(2024, 3, 1)),
    ], "user_id bigint, user_created_at timestamp, username string, account_desc string, "
       "n_following bigint, n_followers bigint, n_total_tweets bigint, observed_at timestamp")
    later = dt.datetime(2024, 2, 10)
    batch = wide_rows(spark, [
        {"user_id": 1, "tweet_id": 10, "username": "alice2", "account_desc": "desc", "extracted_at": later},
        {"user_id": 2, "tweet_id": 11, "username": "bob", "account_desc": "filled", "extracted_at": later},
        {"user_id": 3, "tweet_id": 12, "username": "carol", "account_desc": "c", "n_followers": 99,
         "extracted_at": later},
        {"user_id": 4, "tweet_id": 13, "username": "dan_old", "account_desc": "d", "extracted_at": later},
        {"user_id": 5, "tweet_id": 14, "username": "eve", "extracted_at": later},
    ])
    got = {r["user_id"]: r["action"] for r in normalize.upsert_users(users, batch).collect()}
    assert got == {1: "update", 2: "update", 3: "unchanged", 4: "unchanged", 5: "insert"}


def test_compaction_keeps_latest_extraction(spark):
    df = wide_rows(spark, [
        {"tweet_id": 1, "row_id": 1, "extracted_at": T0, "text": "old"},
        {"tweet_id": 1, "row_id": 2, "extracted_at": T0 + dt.timedelta(hours=1), "text": "new"},
        {"tweet_id": 1, "row_id": 3, "extracted_at": None, "text": "none"},
        {"tweet_id": None, "row_id": 4, "text": "dropped"},
    ])
    got = normalize.compact_tweets(df).collect()
    assert len(got) == 1 and got[0]["text"] == "new"


def test_accounts_of_a_very_common_name_are_dealt_over_tasks(spark, monkeypatch):
    from tweetlake.operators import identity

    monkeypatch.setattr(identity, "HUB_EDGES", 20)
    pairs = [(i, "everyone") for i in range(100, 400)] + [(i, f"n{i % 7}") for i in range(300, 420)] + [(5, "n3"), (1, "alone")]
    edges = spark.createDataFrame(pairs, "user_id long, username string")
    found = {r.user_id: r.label for r in identity.connected_ids(edges).collect()}
    assert found == {**{i: 5 for i in range(100, 420)}, 5: 5, 1: 1}


def test_identity_chains(spark):
    tweets = wide_rows(spark, [{"tweet_id": 1, "user_id": 1, "username": "a"},
                               {"tweet_id": 2, "user_id": 2, "username": "a"},
                               {"tweet_id": 3, "user_id": 2, "username": "b"},
                               {"tweet_id": 4, "user_id": 3, "username": "b"},
                               {"tweet_id": 5, "user_id": 4, "username": "c"}])
    users = spark.createDataFrame([(3, "d"), (5, "d")], "user_id bigint, username string")
    from tweetlake.operators.identity import username_identity_groups

    got = {r["user_id"]: (r["group_id"], r["group_size"])
           for r in username_identity_groups(tweets, users).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 5: (1, 4), 4: (4, 1)}
