"""Jobs on stored tables: any order of loads, reruns, interruptions and arrivals.

All rows, records and credentials are made up for the tests.
"""

import datetime as dt
import shutil

import pytest

from tests.helpers import T0, admin_rows, request_rows, wide_rows
from tweetlake.__main__ import main
from tests.test_warehouse import _dump, _raw_records, _record
from tweetlake.operators import normalize
from tweetlake.plans import changes, loads, warehouse
from tweetlake.plans.layout import Warehouse
from tweetlake.schemas import USERS
from tweetlake.sources.replaced import read_replaced, replace_table
from tweetlake.streaming.counts import table_stream
from tweetlake.streaming.dedup import new_tweets_table, stream_new_tweets
from tweetlake.streaming.requests import request_statuses, stream_apply_requests

CHANGES = ("user_id long, seq long, op string, username string, account_desc string, n_following long, n_followers long, "
           "changed_at timestamp")


def change(user, seq, op, name=None, desc=None, following=None):
    return user, seq, op, name, desc, following, None, T0 + dt.timedelta(hours=seq)


def user(user_id, name, day=0, desc="d"):
    return user_id, T0, name, desc, 1, 2, 3, T0 - dt.timedelta(days=30 - day)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_replaced_tables_stay_whole_when_a_write_breaks_off(spark, tmp_path):
    path = str(tmp_path / "t")
    assert read_replaced(spark, path, "id long").count() == 0
    spark.range(3).write.parquet(path)
    for n in (5, 6, 0, 7):
        replace_table(read_replaced(spark, path).limit(0).union(spark.range(n)), path)
        assert read_replaced(spark, path).count() == n
    broken = spark.range(2).selectExpr("id + assert_true(id < 1, 'stop') AS id")
    with pytest.raises(Exception, match="stop"):
        replace_table(broken, path)
    assert read_replaced(spark, path).count() == 7


def test_user_changes_apply_in_order_and_saving_twice_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "users")
    replace_table(spark.createDataFrame([user(1, "old"), user(1, "older", -5), user(2, "gone"), user(3, "same"), user(3, "same")], USERS), path)
    batch = spark.createDataFrame([
        change(1, 1, "update", "new"), change(1, 2, "update", None, ""), change(1, 3, "UPDATE", "x"),
        change(2, 4, "create", "c", "c"), change(2, 5, "delete"),
        change(4, 6, "delete"), change(4, 7, "update", "back"), change(4, 8, "update", None, "desc"),
        change(5, 9, "create", "five", "five"), change(5, 10, "create", "5"),
    ], CHANGES).repartition(3)
    saved = {r.user_id: (r.present, r.username, r.account_desc, r.n_total_tweets, r.observed_at) for r in changes.save_user_changes(spark, path, batch).collect()}
    at = lambda seq: T0 + dt.timedelta(hours=seq)
    assert saved == {1: (True, "new", "", 3, at(2)), 2: (False, None, None, None, None), 4: (True, "back", "desc", None, at(8)),
                     5: (True, "5", None, None, at(10))}
    table = rows_of(read_replaced(spark, path))
    latest = {r.user_id: r.username for r in normalize.latest_user_profiles(read_replaced(spark, path)).collect()}
    assert latest == {1: "new", 3: "same", 4: "back", 5: "5"} and len(table) == 7
    changes.save_user_changes(spark, path, batch)
    assert rows_of(read_replaced(spark, path)) == table


def test_loads_and_changes_share_one_users_table_in_any_order(spark, tmp_path):
    day = lambda n, uid, name: _raw_records(spark, [_record(f"d/{n}.csv", 2, n, uid, name, None, f"2024-02-0{n} 10:00:00")])
    steps = {
        "normalized": lambda wh: loads.normalized_load(spark, day(1, 1, "a"), wh),
        "refresh": lambda wh: loads.warehouse_refresh(spark, day(2, 2, "b"), wh),
        "changes": lambda wh: changes.save_user_changes(spark, wh.users, spark.createDataFrame([change(3, 1, "create", "c")], CHANGES)),
    }
    for order in (["normalized", "refresh", "changes"], ["changes", "refresh", "normalized"], ["refresh", "normalized", "changes"]):
        wh = Warehouse(str(tmp_path / "-".join(order)))
        for step in order:
            steps[step](wh)
        assert {r.username for r in read_replaced(spark, wh.users).collect()} == {"a", "b", "c"}
        assert {r.tweet_id for r in loads.read_tweets(spark, wh).collect()} == {1, 2}


def test_erased_users_leave_nothing_behind(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    tag = "[{'text': 'x', 'indices': [0, 1]}]"
    rows = [{"tweet_id": 1, "user_id": 1, "created_at": T0, "hashtags": tag}, {"tweet_id": 1, "username": "copy", "hashtags": tag},
            {"tweet_id": 1, "user_id": 2, "created_at": T0}, {"tweet_id": 2, "user_id": 2, "created_at": T0, "hashtags": tag},
            {"tweet_id": 3, "user_id": 1, "created_at": T0 + dt.timedelta(days=2)}]
    tweets, users = wide_rows(spark, rows), spark.createDataFrame([user(1, "a"), user(1, "a"), user(2, "a")], USERS)
    warehouse.create_wide_table(tweets, wh.wide)
    replace_table(users, wh.users)
    loads.normalize_archive(spark, tweets, users, wh)
    batch = spark.createDataFrame([change(1, 1, "create"), change(1, 2, "delete"), change(2, 1, "delete"), change(2, 3, "update"),
                                   change(9, 4, "delete")], CHANGES)
    assert rows_of(changes.erase_users(spark, wh, batch)) == [(1, 2, 2), (9, 0, 0)]
    # An interrupted run could leave a row that no longer tells its user.
    warehouse.append_wide_rows(wide_rows(spark, [rows[1]]), wh.wide)
    assert rows_of(changes.erase_users(spark, wh, batch)) == [(1, 0, 0), (9, 0, 0)]
    assert [r.tweet_id for r in warehouse.read_wide_table(spark, wh.wide).collect()] == [2]
    assert [r.user_id for r in read_replaced(spark, wh.users).collect()] == [2]
    assert {r.tweet_id for t in (wh.hashtags, wh.latest_tweets) for r in read_replaced(spark, t).collect()} == {2}
    assert {r.user_id for r in read_replaced(spark, wh.history).collect()} == {2}


def test_profile_history_follows_renames_and_returns(spark):
    shot = lambda hours, name, desc=None, **more: {"user_id": 1, "username": name, "account_desc": desc, "extracted_at": T0 + dt.timedelta(hours=hours), **more}
    rows = [shot(0, "a"), shot(1, "a", n_followers=9), shot(2, "b"), shot(2, "a", "z"), shot(30, "b"), shot(60, "a"), shot(61, "a", ""), {"user_id": 1, "username": "late"}]
    users = spark.createDataFrame([(1, None, "b", None, None, None, None, T0 + dt.timedelta(hours=40))], USERS)
    found = normalize.profile_history(wide_rows(spark, rows + rows, 3), users).orderBy("valid_from").collect()
    at = lambda h: None if h is None else T0 + dt.timedelta(hours=h)
    assert [tuple(r)[1:] for r in found] == [("a", None, at(0), at(2)), ("b", None, at(2), at(60)), ("a", None, at(60), at(61)), ("a", "", at(61), None)]


def test_daily_load_reports_every_file(spark, tmp_path):
    land, wh = tmp_path / "landing", Warehouse(str(tmp_path / "wh"))
    _dump(land / "a.csv", [1, 2, 2])
    _dump(land / "old" / "b.csv", [9])
    warehouse.create_wide_table(wide_rows(spark, [{"tweet_id": 1, "username": "x"}]), wh.wide)
    spark.createDataFrame([("old/b.csv", None)], "file_name string, loaded_at timestamp").write.parquet(wh.ledger)
    assert rows_of(loads.daily_load(spark, str(land), wh)) == [("a.csv", "loaded", 3, 3, 0, 1), ("old/b.csv", "skipped", 1, 0, 0, 0)]
    (land / "c.csv").write_text((land / "a.csv").read_text().replace(",7,u7,", ",x,u7,", 1))
    assert rows_of(loads.daily_load(spark, str(land), wh))[1] == ("c.csv", "loaded", 3, 2, 1, 0)
    assert main(["daily_load", str(land), "--warehouse", wh.root, "--output", str(tmp_path / "report")]) == 0
    assert {r.status for r in spark.read.parquet(str(tmp_path / "report")).collect()} == {"skipped"}
    assert main(["refresh", str(land), "--warehouse", str(tmp_path / "other")]) == 0
    assert {r.tweet_id for r in loads.read_tweets(spark, Warehouse(str(tmp_path / "other"))).collect()} == {1, 2, 9}


def arrive(frame, folder, scratch, tag):
    """Put the rows of ``frame`` as one file into ``folder``."""
    part = scratch / tag
    frame.coalesce(1).write.parquet(str(part))
    folder.mkdir(exist_ok=True)
    shutil.copy(next(part.glob("*.parquet")), folder / f"{tag}.parquet")


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 2, 1, 0], [1, 3, 0, 2]])
def test_streamed_tweets_do_not_depend_on_the_order_of_arrival(spark, tmp_path, order):
    parts = [[_record("d/1.csv", 2, 1, 7, "u", None, "2024-02-01 10:00:00")],  # Stored already.
             [_record("d/2.csv", 2, 2, 7, "late", None, "2024-02-03 10:00:00"), _record("d/2.csv", 3, 3, 7, "u", None, "2024-02-03 10:00:00")],
             [_record("d/3.csv", 2, 2, 7, "early", None, "2024-02-02 10:00:00")],
             [_record("d/4.csv", 2, 2, 7, "early", None, "2024-02-02 10:00:00"), {"file_path": "d/4.csv", "line_no": 3}]]
    parts = [[{**r, "text": r.get("username")} for r in part] for part in parts]
    table, source = str(tmp_path / "tweets"), tmp_path / "in"
    for i in order:
        frame = _raw_records(spark, parts[i])
        arrive(frame, source, tmp_path, f"p{i}")
        stored = wide_rows(spark, [{"tweet_id": 1 if i == order[0] else 3}])
        stream_new_tweets(spark, table_stream(spark, str(source), frame.schema), stored, table, str(tmp_path / "ckpt")).awaitTermination()
    assert {(r.tweet_id, r.text) for r in new_tweets_table(spark, table).collect()} == {(2, "early"), (3, "u")}
    assert new_tweets_table(spark, table).count() == 2


@pytest.mark.parametrize("cuts", [[], [1, 2, 3, 4, 5, 6], [3]])
def test_streamed_requests_end_like_one_batch(spark, tmp_path, cuts):
    from tests.test_warehouse import DIGEST
    from tweetlake.functions.ids import derived_tweet_id
    from pyspark.sql import functions as F

    first, second = spark.range(1).select(*[F.element_at(F.array(derived_tweet_id(F.lit(r))), 1) for r in ("a1", "a2")]).first()
    signed = {"principal": "ops", "credential_digest": DIGEST}
    add = lambda rid, seq: {"request_id": rid, "seq": seq, "op": "add", "username": "n", "text": "t", **signed}
    requests = [{"request_id": "d", "seq": 1, "op": "delete", "tweet_id": str(first), **signed}, add("a1", 2),
                {"request_id": "u", "seq": 3, "op": "update", "tweet_id": str(second), "text": "edited", **signed}, add("a2", 4), add("a2", 4),
                {"request_id": "u2", "seq": 5, "op": "update", "tweet_id": "5", "language": "uk", **signed}, add("a3", 6)]
    stored = wide_rows(spark, [{"tweet_id": first, "username": "x"}, {"tweet_id": 5, "username": "y", "created_at": T0}])
    admins, outcomes = admin_rows(spark, [(1, "ops", DIGEST)]), []
    for name in ("batch", "stream"):
        path = str(tmp_path / name)
        warehouse.create_wide_table(stored, path)
        if name == "batch":
            statuses = changes.apply_requests(spark, path, request_rows(spark, requests), admins)
        else:
            bounds, source = [0, *cuts, len(requests)], tmp_path / "in"
            for a, b in zip(bounds, bounds[1:]):
                frame = request_rows(spark, requests[a:b])
                arrive(frame, source, tmp_path, f"p{a}")
                stream_apply_requests(spark, table_stream(spark, str(source), frame.schema), admins, path, str(tmp_path / "status"),
                                      str(tmp_path / "ckpt")).awaitTermination()
            statuses = request_statuses(spark, str(tmp_path / "status"))
        outcomes.append((rows_of(statuses), rows_of(warehouse.read_wide_table(spark, path))))
    assert outcomes[0] == outcomes[1]
    assert dict((r[0], r[1]) for r in outcomes[0][0])["a1"] == "duplicate"
