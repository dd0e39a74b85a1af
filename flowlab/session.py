"""Session and storage helpers."""

from __future__ import annotations

import hashlib
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "flowlab",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and Arrow transfer.

    On a cluster, leave ``master`` unset and let the launcher decide; size
    ``shuffle_partitions`` to the data (AQE coalesces small partitions).
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.adaptive.enabled", "true")
          .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
          .config("spark.sql.adaptive.skewJoin.enabled", "true")
          .config("spark.sql.session.timeZone", "UTC")
          .config("spark.sql.execution.arrow.pyspark.enabled", "true")
          .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and exports written by jobs.

    The cluster names it in ``spark.checkpoint.dir``.  Only where that is
    unset (local runs and tests) is a folder under the warehouse chosen and
    registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # Spark appends a per-application folder to the configured one.
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/_flowlab_work"
    sc.setCheckpointDir(root)
    return root


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where a result feeds two branches that must see the very same
    partitions (partition ids, row order), and to cut long lineage; the
    copy survives the loss of any executor.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(spark))
    return df.checkpoint(eager=True)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000):
    """Jobs run inside the block send Python workers at most so many rows at a time.

    For whole texts, of which Spark's usual 10,000 take much memory on both sides.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    if 0 < int(old) <= rows:
        yield
        return
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def stable_path(spark: SparkSession, name: str, *settings) -> str:
    """A folder under :func:`work_root` that is the same for the same settings."""
    return f"{work_root(spark)}/{name}-{hashlib.sha256(repr(settings).encode()).hexdigest()[:12]}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under :func:`work_root`."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
