"""Session settings and the shared work folder.

Jobs that write (CSV exports, partitioned tables, stream checkpoints and
sinks, merge targets) place their output under the folder named by the
session's ``spark.checkpoint.dir``.  On a cluster that folder is shared
storage, so written tables and checkpoints survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "veritab", work_dir: str | None = None) -> SparkSession:
    """A session with the settings every job here is planned for.

    Adaptive execution re-plans joins at runtime (broadcasting a side only
    once its measured size is under the threshold), coalesces small shuffle
    partitions and splits skewed join partitions.  Stream state lives in
    RocksDB, off the JVM heap, so per-session state can grow with the number
    of sessions.  ``work_dir`` is the shared folder for tables and checkpoints,
    which can only be set when a session starts.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if work_dir:
        builder = builder.config(CHECKPOINT_DIR_KEY, work_dir)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from the session (``spark.checkpoint.dir``); the cluster names it.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # temporary folder is the shared folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="veritab-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a shared folder before running jobs that write"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stable_path(spark: SparkSession, name: str) -> str:
    """A fixed folder under the work root, for tables that a re-run replaces."""
    return f"{work_root(spark)}/{name}"
