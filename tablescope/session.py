"""Session helpers: a tuned local session for command-line runs and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library is written for: adaptive execution (partition
# coalescing and skew-join splitting at runtime), UTC wall-clock dates, Arrow
# batches bounded in bytes (stored files travel to Python whole), and the RocksDB
# state store, which keeps large streaming state (one row per sample id) off the heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tablescope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a path every executor can reach (HDFS, object store);
    it is read from the session and never invented.  Only a local-mode session with
    no setting gets a fresh private folder, so that tests and laptop runs work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablescope-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder under the shared checkpoint root for a job's tables or stream state.

    ``fresh`` gives a new, unused folder per call, so nothing earlier is replaced.
    """
    root = checkpoint_root(spark).rstrip("/")
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return f"{root}/tablescope/{leaf}"


TABLES_SETTING = "tablescope.tables.dir"


def kept_path(spark: SparkSession, name: str) -> str:
    """Where a named job keeps its tables and stream state from run to run: under the folder that the session setting
    ``tablescope.tables.dir`` names, which all executors must reach.  Without it, each run has a folder of its own."""
    base = spark.conf.get(TABLES_SETTING, None)
    return f"{base.rstrip('/')}/{name}" if base else work_path(spark, name)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local folders can be listed with the standard library."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
