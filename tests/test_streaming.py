"""Streams: restarts read only new files, and stream results equal the batch results."""

import os
import shutil

from tests.helpers import wide_rows
from tweetlake.plans import warehouse
from tweetlake.plans.loads import Warehouse, incremental_load
from tweetlake.streaming import counts, ingest

HEADER = (",userid,username,acctdesc,location,following,followers,totaltweets,usercreatedts,"
          "tweetid,tweetcreatedts,retweetcount,text,hashtags,language,coordinates,favorite_count,"
          "extractedts\n")


def _dump(path, ids):
    """A made-up dump for the test; its last record is broken on purpose (no ids, no times)."""
    path.parent.mkdir(parents=True, exist_ok=True)
    body = "".join(f"{i},7,u7,,Kyiv,1,2,3,2015-06-01 00:00:00,{t},2024-02-01 09:00:00,0,x,[],en,,1,"
                   f"2024-02-01 10:00:00\n" for i, t in enumerate(ids))
    path.write_text(HEADER + body + "9,,u,,,,,,,,,,,,,,,\n", encoding="utf-8")


def test_file_stream_resumes_and_equals_batch(spark, tmp_path):
    land = tmp_path / "landing"
    _dump(land / "a" / "1.csv", [1, 2])
    wh = Warehouse(str(tmp_path / "wh"))
    ck = str(tmp_path / "ck")
    q = ingest.stream_ingest(spark, str(land), wh, ck)
    q.awaitTermination()
    first_rows = sum(p["numInputRows"] for p in q.recentProgress)
    _dump(land / "b" / "1.csv", [3])
    q = ingest.stream_ingest(spark, str(land), wh, ck)
    q.awaitTermination()
    second_rows = sum(p["numInputRows"] for p in q.recentProgress)
    assert (first_rows, second_rows) == (3, 2)
    streamed = sorted(tuple(r) for r in warehouse.read_wide_table(spark, wh.wide, True).collect())
    batch = sorted(tuple(r) for r in incremental_load(spark, str(land), Warehouse(str(tmp_path / "b"))).collect())
    assert streamed == batch and len(batch) == 3
    assert spark.read.parquet(wh.rejects).count() == 2


def test_running_counts_survive_restart(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    stage = tmp_path / "stage"
    rows = [{"tweet_id": i, "language": lang, "hashtags": tags}
            for i, (lang, tags) in enumerate([("en", "[{'text': 'a', 'indices': [0, 1]}]"), (None, "[]"),
                                              ("en", "junk"), ("de", '[{"text": "a", "indices": [1, 2]}]')])]
    df = wide_rows(spark, rows)
    schema = df.schema
    for i, part in enumerate((rows[:2], rows[2:])):
        wide_rows(spark, part).coalesce(1).write.parquet(str(stage / str(i)))
    log, ck = str(tmp_path / "log"), str(tmp_path / "ck")
    for i in range(2):
        for name in os.listdir(stage / str(i)):
            if name.endswith(".parquet"):
                shutil.copy(stage / str(i) / name, src / f"{i}-{name}")
        stream = counts.table_stream(spark, str(src), schema)
        counts.run_counts(counts.language_counts(stream), log, ck).awaitTermination()
    got = {r["language"]: r["frequency"] for r in counts.current_counts(spark, log, "language").collect()}
    assert got == {"en": 2, None: 0, "de": 1}
