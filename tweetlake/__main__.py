"""Run a job from the command line.

    python -m tweetlake JOB TABLES_DIR [--output PATH] [--format parquet|json|csv] [--show N]
    python -m tweetlake daily_load|incremental_load|refresh|stream_ingest|sync_dumps LANDING_DIR --warehouse ROOT

``JOB`` is the name of a function in ``tweetlake.jobs.reads``, ``.tables`` or
``.exports``; ``python -m tweetlake --list`` prints them.  With ``--output``
the result is written there (the folder must not exist yet); otherwise the
first rows are printed.  The loads bring the landing files that are not loaded
yet into the warehouse at ``ROOT``: ``daily_load`` appends their records to the
wide table and reports on every file, ``refresh`` updates the tweets, users and
languages tables; ``sync_dumps`` also follows dumps that were corrected or withdrawn.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from tweetlake.jobs import accounts, activity, archive, exports, reads, tables
from tweetlake.plans.layout import Warehouse
from tweetlake.plans.loads import daily_load, incremental_load, refresh
from tweetlake.plans.sync import sync_dumps
from tweetlake.plans.warehouse import read_wide_table
from tweetlake.streaming import ingest

_MODULES = (accounts, activity, archive, reads, tables, exports)
_HELPERS = {"tweet_rows", "user_profiles"}


def available_jobs() -> dict:
    """Job name to function, for every public job taking ``(spark, tables_dir)``."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in _HELPERS:
                jobs[name] = fn
    return jobs


def stream_ingest(spark: SparkSession, landing_dir: str, wh: Warehouse) -> DataFrame:
    """Load the files that arrived since the last run as a stream, then return the stored tweets."""
    ingest.stream_ingest(spark, landing_dir, wh, wh.table("ingest_checkpoint")).awaitTermination()
    return read_wide_table(spark, wh.wide)


LOADS = {"daily_load": daily_load, "incremental_load": incremental_load, "refresh": refresh, "stream_ingest": stream_ingest,
         "sync_dumps": sync_dumps}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tweetlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--warehouse")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in sorted((jobs | LOADS).items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs | LOADS or not args.tables_dir:
        parser.error("give a job name (see --list) and a folder of tables")
    if args.job in LOADS and not args.warehouse:
        parser.error("a load needs --warehouse")

    spark = (SparkSession.builder.appName(f"tweetlake-{args.job}")
             .config("spark.sql.session.timeZone", "UTC").getOrCreate())
    if args.job in LOADS:
        result = LOADS[args.job](spark, args.tables_dir, Warehouse(args.warehouse))
    else:
        result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
