"""Late files, interrupted writes, histories and odd fields: nothing is lost or fails.

All rows are made up for the tests.
"""

import datetime as dt
import os
import time

from tests.helpers import T0, request_rows, wide_rows
from tweetlake.operators import changes, normalize
from tweetlake.plans import warehouse
from tweetlake.streaming.counts import table_stream


def test_streams_read_files_much_older_than_the_newest(spark, tmp_path):
    source, checkpoint = str(tmp_path / "in"), str(tmp_path / "ckpt")
    seen = []

    def run():
        query = (table_stream(spark, source, "id long").writeStream.option("checkpointLocation", checkpoint)
                 .foreachBatch(lambda df, _: seen.extend(r.id for r in df.collect())).trigger(availableNow=True).start())
        query.awaitTermination()

    spark.range(1).coalesce(1).write.parquet(source)
    run()
    spark.range(7, 8).coalesce(1).write.mode("append").parquet(source)
    late = max((os.path.join(source, f) for f in os.listdir(source) if f.endswith(".parquet")), key=os.path.getmtime)
    os.utime(late, (time.time() - 10 * 86400,) * 2)
    run()
    assert sorted(seen) == [0, 7]


def test_updates_of_one_tweet_all_count_in_order(spark):
    rows = [{"request_id": str(i), "seq": i, "op": "update", "tweet_id": "5", **new} for i, new in enumerate(
        [{"text": "a"}, {"text": "b", "location": "x"}, {"language": "uk"}])]
    left = changes.merged_updates(request_rows(spark, rows)).collect()
    assert [(r.new_text, r.new_location, r.new_language, r.new_username) for r in left] == [("b", "x", "uk", None)]


USERS = ("user_id long, user_created_at timestamp, username string, account_desc string, n_following long, "
         "n_followers long, n_total_tweets long, observed_at timestamp")


def test_upsert_keeps_older_snapshots(spark):
    def user(name, day):
        values = {"user_id": 1, "username": name, "observed_at": T0 + dt.timedelta(days=day)}
        return tuple(values.get(c.split()[0]) for c in USERS.split(", "))

    users = spark.createDataFrame([user("first", 0), user("second", 1), user("third", 2)], USERS)
    batch = wide_rows(spark, [{"user_id": 1, "username": "fourth", "tweet_id": 9, "extracted_at": T0 + dt.timedelta(days=3)}])
    after = normalize.upserted_users_table(users, normalize.upsert_users(users, batch))
    assert {r.username for r in after.collect()} == {"first", "second", "fourth"}
