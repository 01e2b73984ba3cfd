"""Stored-table behaviour: reruns, crashes, subfolders, deletes of a partition's last row, retried inserts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.helpers import T0, admin_rows, request_rows, wide_rows
from tests.test_plans import plan
from tweetlake.plans import changes as change_plans
from tweetlake.plans import loads, warehouse
from tweetlake.sources.replaced import read_replaced

# Made-up credential for the tests.
DIGEST = "c" * 64

HEADER = (",userid,username,acctdesc,location,following,followers,totaltweets,usercreatedts,"
          "tweetid,tweetcreatedts,retweetcount,text,hashtags,language,coordinates,favorite_count,"
          "extractedts\n")


def _dump(path, ids, day="2024-02-01"):
    """A made-up dump for the test."""
    path.parent.mkdir(parents=True, exist_ok=True)
    body = "".join(
        f"{i},7,u7,,Kyiv,1,2,3,2015-06-01 00:00:00,{tid},{day} 09:00:00,0,\"text {tid}\",[],en,,1,"
        f"{day} 10:00:00\n" for i, tid in enumerate(ids))
    path.write_text(HEADER + body, encoding="utf-8")


def test_delete_removes_every_copy_and_empty_partitions(spark, tmp_path):
    path = str(tmp_path / "wide")
    warehouse.create_wide_table(wide_rows(spark, [
        {"tweet_id": 1, "created_at": T0, "text": "a"},
        {"tweet_id": 1, "created_at": T0, "text": "a"},
        {"tweet_id": 2, "created_at": T0, "text": "b"},
        {"tweet_id": 3, "created_at": T0 + dt.timedelta(days=3), "text": "alone"},
    ]), path)
    reqs = request_rows(spark, [{"request_id": "d1", "seq": 1, "op": "delete", "tweet_id": "1"},
                                {"request_id": "d2", "seq": 2, "op": "delete", "tweet_id": "3"},
                                {"request_id": "d3", "seq": 3, "op": "delete", "tweet_id": "111"}])
    change_plans.delete_from_table(spark, path, reqs)
    left = warehouse.read_wide_table(spark, path).collect()
    assert [r["tweet_id"] for r in left] == [2]
    parts = spark.read.parquet(path).select("created_date").distinct().collect()
    assert [r["created_date"] for r in parts] == [dt.date(2024, 2, 25)]


def test_retried_insert_adds_one_row(spark, tmp_path):
    path = str(tmp_path / "wide")
    warehouse.create_wide_table(wide_rows(spark, [{"tweet_id": 9, "created_at": T0, "username": "x"}]), path)
    add = {"request_id": "r1", "seq": 1, "op": "add", "principal": "ops", "credential_digest": DIGEST,
           "username": "someone", "text": "hi"}
    reqs = request_rows(spark, [add, add])
    admins = admin_rows(spark, [(1, "ops", DIGEST)])
    first = {r["request_id"]: r["status"] for r in change_plans.apply_requests(spark, path, reqs, admins).collect()}
    second = {r["request_id"]: r["status"] for r in change_plans.apply_requests(spark, path, reqs, admins).collect()}
    assert first == {"r1": "applied"} and second == {"r1": "duplicate"}
    table = warehouse.read_wide_table(spark, path)
    added = table.where(F.col("username") == "someone").collect()
    assert len(added) == 1
    assert sum(added[0][c] is None for c in table.columns) == 15
    from tweetlake.operators import lookup

    assert lookup.by_username(table, "someone").count() == 1
    assert lookup.by_interval(table, "20000101000000", "20991231000000").where(
        F.col("username") == "someone").count() == 0
    assert os.path.isdir(path)


def test_rewrite_keeps_source_partitions(spark, tmp_path):
    path = str(tmp_path / "wide")
    rows = wide_rows(spark, [
        {"tweet_id": 1, "created_at": T0, "text": "a"},
        {"tweet_id": 2, "created_at": T0, "text": "b"},
        {"tweet_id": 3, "created_at": T0, "text": "c"},
    ]).withColumn("source_file", F.when(F.col("tweet_id") == 3, F.lit("s/240201.csv"))
                  .otherwise(F.lit("s/240202 x.csv")))
    warehouse.create_wide_table(rows, path)
    reqs = request_rows(spark, [{"request_id": "d1", "seq": 1, "op": "delete", "tweet_id": "1"},
                                {"request_id": "d2", "seq": 2, "op": "delete", "tweet_id": "3"}])
    assert change_plans.delete_from_table(spark, path, reqs) == 2
    left = warehouse.read_wide_table(spark, path, with_source=True).collect()
    assert [(r["tweet_id"], r["source_file"]) for r in left] == [(2, "s/240202 x.csv")]


def test_replayed_request_batch_is_applied_once(spark, tmp_path):
    path = str(tmp_path / "wide")
    warehouse.create_wide_table(wide_rows(spark, [{"tweet_id": 9, "created_at": T0, "username": "x"}]), path)
    reqs = request_rows(spark, [
        {"request_id": "r1", "seq": 1, "op": "add", "principal": "ops", "credential_digest": DIGEST,
         "username": "someone", "text": "hi"},
        {"request_id": "r2", "seq": 2, "op": "update", "principal": "ops", "credential_digest": DIGEST,
         "tweet_id": "9", "text": "edited"},
    ])
    admins = admin_rows(spark, [(1, "ops", DIGEST)])
    outcomes = str(tmp_path / "outcomes")
    runs = [
        {r["request_id"]: r["status"] for r in change_plans.apply_requests(
            spark, path, reqs, admins, batch_tag="requests/batch-0", outcomes_path=outcomes).collect()}
        for _ in range(2)
    ]
    assert runs[0] == runs[1] == {"r1": "applied", "r2": "applied"}
    table = warehouse.read_wide_table(spark, path)
    assert table.where(F.col("username") == "someone").count() == 1
    assert table.where(F.col("tweet_id") == 9).first()["text"] == "edited"


def _raw_records(spark, rows):
    from tweetlake.schemas import RAW_NAMES

    cols = ["file_path", "line_no"] + RAW_NAMES
    schema = "file_path string, line_no bigint, " + ", ".join(f"`{c}` string" for c in RAW_NAMES)
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def _record(path, line, tid, uid, name, desc, extracted, lang="en"):
    return {"file_path": path, "line_no": line, "_c0": str(line), "userid": str(uid), "username": name,
            "acctdesc": desc, "usercreatedts": "2015-06-01 00:00:00", "tweetid": str(tid),
            "tweetcreatedts": "2024-02-01 09:00:00", "retweetcount": "0", "text": f"t{tid}",
            "hashtags": "[]", "language": lang, "extractedts": extracted}


def test_daily_refresh_rerun_changes_nothing(spark, tmp_path):
    wh = loads.Warehouse(str(tmp_path / "wh"))
    from tweetlake.operators.lookup import split_tweets

    split_tweets(wide_rows(spark, [{"tweet_id": 1, "created_at": T0}])).write.parquet(wh.tweets)
    spark.createDataFrame([(7, None, "old", "d", 1, 1, 1, dt.datetime(2024, 1, 1))],
                          "user_id bigint, user_created_at timestamp, username string, account_desc string, "
                          "n_following bigint, n_followers bigint, n_total_tweets bigint, observed_at timestamp"
                          ).write.parquet(wh.users)
    spark.createDataFrame([("en", dt.datetime(2024, 1, 1))], "language string, first_seen timestamp"
                          ).write.parquet(wh.languages)
    records = _raw_records(spark, [
        _record("d/1.csv", 2, 1, 7, "new", "d", "2024-02-01 10:00:00"),
        _record("d/1.csv", 3, 2, 7, "new", "d", "2024-02-01 11:00:00", lang="uk"),
        _record("d/1.csv", 4, 2, 7, "new", "d", "2024-02-01 10:30:00", lang="uk"),
        _record("d/1.csv", 5, 3, 8, "eve", None, "2024-02-01 10:00:00"),
    ])
    first = loads.warehouse_refresh(spark, records, wh).collect()
    assert sorted(r["tweet_id"] for r in first) == [2, 3]
    assert [r["extracted_at"] for r in first if r["tweet_id"] == 2] == [dt.datetime(2024, 2, 1, 10, 30)]
    users = sorted(tuple(r) for r in read_replaced(spark, wh.users).collect())
    langs = sorted(tuple(r) for r in read_replaced(spark, wh.languages).collect())
    assert sorted(u[2] for u in users) == ["eve", "new"]
    assert [l[0] for l in langs] == ["en", "uk"]
    second = loads.warehouse_refresh(spark, records, wh).collect()
    assert second == []
    assert sorted(tuple(r) for r in read_replaced(spark, wh.users).collect()) == users
    assert sorted(tuple(r) for r in read_replaced(spark, wh.languages).collect()) == langs
    assert spark.read.parquet(wh.tweets).count() == 3


def test_normalized_load_with_zero_one_and_two_known_authors(spark, tmp_path):
    records = _raw_records(spark, [
        _record("d/1.csv", 2, 11, 1, "u1", None, "2024-02-01 10:00:00"),
        _record("d/1.csv", 3, 12, 2, "u2", None, "2024-02-01 10:00:00"),
        _record("d/2.csv", 2, 13, 3, "u3", None, "2024-02-02 10:00:00"),
        _record("d/2.csv", 3, 14, 1, "u1", "later", "2024-02-02 10:00:00"),
    ])
    schema = ("user_id bigint, user_created_at timestamp, username string, account_desc string, "
              "n_following bigint, n_followers bigint, n_total_tweets bigint, observed_at timestamp")
    for known, expected in (([], {1, 2, 3}), ([1], {2, 3}), ([1, 2], {3})):
        wh = loads.Warehouse(str(tmp_path / f"wh{len(known)}"))
        users = spark.createDataFrame([(k, None, f"u{k}", None, None, None, None, T0) for k in known], schema)
        written = loads.normalized_load(spark, records, wh, users).collect()
        assert {r["user_id"] for r in written} == expected
        # An author new in the first file keeps only that file's profiles.
        assert all(r["account_desc"] is None for r in written if r["user_id"] == 1)
        assert {r["user_id"] for r in spark.read.parquet(wh.known_ids).collect()} == expected
        assert spark.read.parquet(wh.tweets).count() == 4
        assert loads.normalized_load(spark, records, wh, users).count() == 0


def test_second_normalized_load_knows_the_authors_of_the_first(spark, tmp_path):
    wh = loads.Warehouse(str(tmp_path / "wh"))
    users = spark.createDataFrame([], "user_id bigint")
    days = [_record("d/1.csv", 2, 11, 1, "u1", None, "2024-02-01 10:00:00"),
            _record("d/2.csv", 2, 12, 1, "u1", "later", "2024-02-02 10:00:00"),
            _record("d/2.csv", 3, 13, 2, "u2", None, "2024-02-02 10:00:00")]
    found = [{r["user_id"] for r in loads.normalized_load(spark, _raw_records(spark, days[:n]), wh, users).collect()}
             for n in (1, 3)]
    assert found == [{1}, {2}]


def test_interval_opens_only_the_partitions_of_its_days(spark, tmp_path):
    path = str(tmp_path / "wide")
    days = [{"tweet_id": i, "created_at": T0 + dt.timedelta(days=i)} for i in range(4)]
    warehouse.create_wide_table(wide_rows(spark, [*days, {"tweet_id": 9}]), path)
    table = warehouse.read_wide_table(spark, path, created=(T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)))
    assert sorted(r["tweet_id"] for r in table.collect()) == [1, 2]
    scan = next(line for line in plan(table).splitlines() if line.startswith("PartitionFilters"))
    assert "created_date" in scan


def test_thousands_of_partitions_make_one_flat_partition_filter(spark, tmp_path):
    path = str(tmp_path / "wide")
    rows = wide_rows(spark, [{"tweet_id": 1, "created_at": T0}, {"tweet_id": 2, "created_at": T0}, {"tweet_id": 3}])
    warehouse.create_wide_table(rows.withColumn("source_file", F.when(F.col("tweet_id") == 1, F.lit("s/1.csv"))), path)
    parts = [(T0.date(), f"s/{i}.csv") for i in range(1, 5001)] + [(None, None)]
    table = spark.read.schema(warehouse.STORED_SCHEMA).parquet(path).where(warehouse._in_partitions(parts))
    assert sorted(r["tweet_id"] for r in table.collect()) == [1, 3]


def test_batches_of_many_ids_leave_stored_rows_in_place(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "wide")
    warehouse.create_wide_table(wide_rows(spark, [{"tweet_id": i, "username": "u", "created_at": T0 + dt.timedelta(days=i // 2)} for i in range(6)]), path)
    shuffled = []
    monkeypatch.setattr(warehouse, "ID_LIST_MAX", 1)
    monkeypatch.setattr(warehouse, "clustered", lambda rows: shuffled.append(rows) or rows)
    named = request_rows(spark, [{"request_id": f"r{i}", "seq": i, "op": "delete", "tweet_id": str(i)} for i in (0, 1, 2)])
    assert change_plans.delete_from_table(spark, path, named) == 2 and not shuffled
    assert sorted(r.tweet_id for r in warehouse.read_wide_table(spark, path).collect()) == [3, 4, 5]
