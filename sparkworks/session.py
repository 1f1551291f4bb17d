"""Session settings and the shared working folder.

Jobs that must cut lineage or keep progress (streams, file copies, written
tables) use the folder named by ``spark.checkpoint.dir``.  On a cluster that
folder must be on shared storage and is set by whoever launches the session;
only a local session gets a fresh temporary folder when none is set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job in this library is written for: adaptive execution
# (runtime coalescing, skew-join splitting, broadcast conversion), UTC
# session time, no web UI, and a RocksDB state store so streaming state
# lives off the JVM heap and can grow past executor memory.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "sparkworks",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  A local session without the setting
    gets a new temporary folder; any other session must set it.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not _is_local(spark):
            raise ValueError(
                f"{CHECKPOINT_DIR_KEY} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="sparkworks-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root (not yet created)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_local_dir(path: str) -> str:
    os.makedirs(local_path(path), exist_ok=True)
    return path
