"""The command-line runner lists jobs and writes a job's result."""

import os
from tweetlake.__main__ import main
from tweetlake.plans.warehouse import read_wide_table


def test_job_writes_its_result(spark, data_root, tmp_path):
    out = str(tmp_path / "freq")
    assert main(["language_frequency", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and set(rows[0].asDict()) == {"language", "frequency"}
