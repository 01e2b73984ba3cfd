"""Session-level helpers: time zone, checkpoint and scratch folders, bounded broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables are broadcast only when a row count proves them this small.
BROADCAST_MAX_ROWS = 1_000_000


def use_utc(spark: SparkSession) -> None:
    """Read and render timestamps in UTC, as the archive stores them."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests), a fresh
    folder under the system temp directory is used instead.  On a cluster an
    absent setting is an error, since executors cannot see a local folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
    if not folder:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="tweetlake-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


_MADE_HERE: set[str] = set()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for one run's intermediate tables, under the shared folder."""
    base = shared_folder(spark).rstrip("/")
    folder = f"{base}/tweetlake-{purpose}-{uuid.uuid4().hex[:12]}"
    _MADE_HERE.add(folder)
    return folder


def discard_scratch(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder made by ``scratch_folder`` in this process; any other path is left alone."""
    if folder not in _MADE_HERE:
        return
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    _MADE_HERE.discard(folder)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, so lost executors recompute nothing upstream."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The count is one cheap job over a dimension table.  Beyond the bound the
    frame is returned unchanged and Spark plans a shuffled join instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
