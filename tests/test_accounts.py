"""Posting rhythm, influence and the published copy, against plain Python over small and odd rows.

All rows, names and secrets are made up for the tests.
"""

import datetime as dt
import hashlib
import hmac
import os
import random
import re

import numpy as np
import pytest

from tests.helpers import T0, wide_rows
from tweetlake.jobs.archive import publish_archive as publish_tables
from tweetlake.operators import accounts
from tweetlake.plans.publish import ROW_ORDER, publish_archive
from tweetlake.sources.tables import read_table

HANDLE = re.compile(r"@(\w+)")


def test_rhythm_of_ties_pauses_and_lone_posts(spark):
    post = lambda user, tweet, seconds: {"user_id": user, "tweet_id": tweet, "created_at": seconds and T0 + dt.timedelta(seconds=seconds)}
    rows = [post(1, 1, 1), post(1, 2, 1), post(1, 3, 1.5), post(1, 4, 6 * 3600 + 1.5), post(1, 5, 12 * 3600 + 1), post(1, 5, None),
            post(2, 6, 86400), post(None, 7, 5), post(3, None, 5)]
    found = {tuple(r) for r in accounts.posting_rhythm(wide_rows(spark, rows + rows, 3)).collect()}
    # The pause of exactly six hours ends a run; the one half a second shorter does not.
    assert found == {(1, 5, 3, 0.5, 6 * 3600 - 0.5), (2, 1, 1, None, 0.0)}
    assert accounts.posting_rhythm(wide_rows(spark, [])).count() == 0


def exact_rank(rows):
    """PageRank from the linear equations."""
    links = {(u, v) for u, text in rows for v in HANDLE.findall(text or "") if u is not None and u != v}
    names = sorted({u for u, _ in rows if u is not None} | {v for _, text in rows for v in HANDLE.findall(text or "")})
    place, n = {name: i for i, name in enumerate(names)}, len(names)
    out = {u: sum(1 for a, _ in links if a == u) for u in names}
    spread = np.zeros((n, n))
    for u, v in links:
        spread[place[v], place[u]] = 1 / out[u]
    for u in names:
        if not out[u]:
            spread[:, place[u]] = 1 / n
    score = np.linalg.solve(np.eye(n) - 0.85 * spread, np.full(n, 0.15 / n))
    return {u: (sum(1 for _, v in links if v == u), score[place[u]]) for u in names}


def check_rank(spark, rows):
    found = accounts.influential_accounts(wide_rows(spark, [{"username": u, "text": t} for u, t in rows], 3)).collect()
    want = exact_rank(rows)
    assert len(found) == len(want) and {r.username: r.n_mentioned_by for r in found} == {u: n for u, (n, _) in want.items()}
    assert all(abs(r.score / want[r.username][1] - 1) < 1e-3 for r in found)
    assert abs(sum(r.score for r in found) - 1) < 1e-9


def test_influence_solves_the_equations(spark):
    draw = random.Random(3)
    rows = [(f"u{draw.randrange(40)}", " ".join(f"@u{int(40 * draw.random() ** 3)}" for _ in range(draw.randrange(4)))) for _ in range(120)]
    check_rank(spark, rows + rows[:20] + [("Ю_1", "@@u1 x@u2,@Ю_1 @нове!"), ("u1", None), (None, "@lost"), ("", "@ u3")])


def test_influence_reaches_the_end_of_a_long_chain(spark):
    fans = [(f"fan{i}", "@c0") for i in range(300)]
    check_rank(spark, fans + [(f"c{i}", f"@c{i + 1}") for i in range(12)])


def test_influence_in_a_closed_circle_and_without_mentions(spark):
    check_rank(spark, [("a", "@b"), ("b", "@a @c"), ("c", "@a"), ("d", "@a")])
    check_rank(spark, [("a", "x"), ("b", None)])
    assert accounts.influential_accounts(wide_rows(spark, [])).count() == 0


def test_published_rows_hide_authors_and_handles(spark, tmp_path):
    rows = [{"tweet_id": 1, "user_id": 5, "extracted_at": T0, "text": "old"},
            {"tweet_id": 1, "user_id": 5, "extracted_at": T0 + dt.timedelta(days=1), "text": "@Ann_1: hi\n @Жук!  a@b @ @@c", "location": "Kyiv", "created_at": T0},
            {"tweet_id": 2, "user_id": 5, "text": None}, {"tweet_id": 3, "text": "@user"}, {"tweet_id": 4, "user_id": 6, "text": "x"}]
    aliases = spark.createDataFrame([("kyiv", "Ukraine")], "alias string, country string")
    secret = b"made up for the test" * 5
    copy = publish_archive(wide_rows(spark, rows, 3), aliases, secret, str(tmp_path / "copy"))
    name = lambda user: hmac.new(secret, str(user).encode(), hashlib.sha256).hexdigest()
    assert {tuple(r) for r in copy.collect()} == {
        (name(5), T0.date(), None, "Ukraine", "@user: hi\n @user!  a@user @ @@user", None, None),
        (name(5), None, None, None, None, None, None), (None, None, None, None, "@user", None, None), (name(6), None, None, None, "x", None, None)}
    with pytest.raises(ValueError):
        publish_archive(wide_rows(spark, rows), aliases, b"", str(tmp_path / "other"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_published_archive_keeps_one_row_per_tweet(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    best = {}
    for r in read_table(spark, folder, "tweet_rows").select("tweet_id", *ROW_ORDER).collect():
        key = tuple((v is not None, v.encode() if isinstance(v, str) else v) for v in r[1:])
        if r.tweet_id not in best or key > best[r.tweet_id][0]:
            best[r.tweet_id] = key, r
    kept = [r for _, r in best.values()]
    copy = publish_tables(spark, folder).collect()
    plain = lambda r: (r.language, r.retweet_count, r.favourite_count)
    want = sorted((repr(plain(r)), repr(r.created_at and r.created_at.date()), r.text and HANDLE.sub("@user", r.text) or "") for r in kept)
    assert sorted((repr(plain(r)), repr(r.day), r.text or "") for r in copy) == want
    users = [r.user_id for r in kept if r.user_id is not None]
    names = [r.author for r in copy if r.author is not None]
    assert len(users) == len(names) and len(set(users)) == len(set(names))
