"""Session helpers: a tuned session for the command line and a shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "marketlens", master: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are written for.

    Adaptive execution re-plans joins at runtime (broadcast when a side turns out
    small, split skewed partitions, coalesce small shuffle partitions).  Streaming
    state lives in RocksDB, so per-product state need not fit in executor memory.
    The UI is off: these are batch jobs.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return None


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the session's checkpoint folder, for one run of a job.

    Jobs that need intermediate tables (report runs, stream progress) put them
    here rather than on a machine-local disk, so every executor sees them.
    """
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job state"
        )
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
