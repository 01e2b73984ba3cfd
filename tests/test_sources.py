"""Sources and sinks on small files written by the tests."""

import json

from pyspark.sql import functions as F

from tests.helpers import wide_rows
from tweetlake.sources import tables

HEADER = (",userid,username,acctdesc,location,following,followers,totaltweets,usercreatedts,"
          "tweetid,tweetcreatedts,retweetcount,text,hashtags,language,coordinates,favorite_count,"
          "extractedts\n")


def test_scan_append_and_stage(spark, tmp_path):
    path = str(tmp_path / "t")
    df = wide_rows(spark, [{"tweet_id": 1, "language": "en"}, {"tweet_id": 2, "language": "de"}])
    tables.append_table(df, path, partition_by=["language"])
    tables.append_table(df, path, partition_by=["language"])
    scanned = tables.scan_table(spark, path, ["tweet_id", "language"])
    assert scanned.columns == ["tweet_id", "language"] and scanned.count() == 4
    staged = tables.stage_table(scanned, "tweetlake_test_view")
    assert spark.sql("SELECT count(*) FROM tweetlake_test_view").first()[0] == 4
    tables.drop_table(spark, "tweetlake_test_view")
    assert staged.where(F.col("language") == "en").count() == 2
