"""Property tests: the column rules agree with plain-Python statements of them on generated text."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute
from tests.helpers import wide_rows
from tweetlake.functions.ids import parse_target_id
from tweetlake.operators import normalize, sampling

# Generated field text, including malformed numbers and dates made up for the tests.
numberish = st.one_of(
    st.text(alphabet=" \t-+.,0123456789Kx", max_size=24),
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.integers(min_value=-(2**63), max_value=2**63).map(lambda v: f" {v}.0 "),
)
timeish = st.one_of(
    st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
        lambda d: d.strftime("%Y-%m-%d %H:%M:%S") + (f".{d.microsecond:06d}"[: 1 + (d.microsecond % 7)]
                                                     if d.microsecond % 3 else "")),
    st.text(alphabet="0123456789-: ./", max_size=28),
)

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(numberish, min_size=1, max_size=40))
def test_target_id_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_target_id(F.col("v"))).collect()]
    assert got == [brute.target_id(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["a", "b", None])), max_size=30),
       st.sets(st.integers(1, 6), max_size=6))
def test_new_and_returning_users_split_the_batch(spark, batch, known):
    rows = [{"tweet_id": i, "user_id": u, "username": n} for i, (u, n) in enumerate(batch)]
    df = wide_rows(spark, rows)
    users = spark.createDataFrame([(k,) for k in sorted(known)], "user_id bigint")
    new = {r["user_id"] for r in normalize.new_users(df, users).collect()}
    back = {r["user_id"] for r in normalize.returning_users(df, users).collect()}
    assert new | back == {u for u, _ in batch} and not (new & back)


@SETTINGS
@given(st.integers(0, 10**6), st.integers(1, 40))
def test_seeded_pick_ignores_partitioning(spark, seed, n):
    rows = [{"tweet_id": i % 7, "row_id": i, "text": str(i), "username": "u"} for i in range(n)]
    a = sampling.random_tweet(wide_rows(spark, rows, 1), seed=seed).collect()
    b = sampling.random_tweet(wide_rows(spark, rows, 5), seed=seed).collect()
    assert a == b


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 30), st.sampled_from("abcdefghij")), min_size=1, max_size=60))
def test_identity_groups_match_union_find(spark, pairs):
    from tweetlake.operators.identity import username_identity_groups

    rows = [{"tweet_id": i, "user_id": u, "username": n} for i, (u, n) in enumerate(pairs)]
    tweets = wide_rows(spark, rows)
    users = spark.createDataFrame([], "user_id bigint, username string")
    got = {tuple(r) for r in username_identity_groups(tweets, users).collect()}
    want = set(brute.identity_groups(rows, []))
    assert got == want
