"""Spark session settings and the shared work folder of a job.

Jobs that write intermediate tables, stream checkpoints or stored tables put them
below the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared storage (HDFS, object store) on a cluster; only a local-mode session without
one gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Landed .gz files travel to Python whole (one row per file) for gunzip; the
    # byte cap keeps an Arrow batch of such rows bounded, whatever the row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    # Streaming counts over millions of keys keep their state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "logtally", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    return root or None


def work_root(spark: SparkSession) -> str:
    """Shared folder for this job's tables and checkpoints.

    Uses the session's checkpoint folder. A local-mode session without one gets a
    fresh temporary folder, which is also set as its checkpoint folder; any other
    session must name a shared folder in ``spark.checkpoint.dir``.
    """
    root = _checkpoint_root(spark)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "") or ""
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="logtally-")
        spark.sparkContext.setCheckpointDir(root)
        return _checkpoint_root(spark).rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder on shared storage")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work root for one run of one job."""
    return f"{work_root(spark)}/logtally/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str) -> str | None:
    """The folder that every run of the job called ``name`` continues in.

    It lies below the folder set in ``spark.checkpoint.dir``; None without that setting.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    return f"{root.rstrip('/')}/logtally/{name}" if root else None


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
