"""Session defaults and the shared storage location that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every worklens job relies on: UTC wall-clock semantics, adaptive
# execution (runtime broadcast choice, partition coalescing, skew-join splits)
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "worklens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the worklens defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). Where neither is set, a folder in the session's warehouse is
    used, which all executors reach as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/worklens/{label}-{uuid.uuid4().hex[:12]}"


def warehouse_location(spark: SparkSession) -> str:
    """Where stored tables are kept under lasting names, unless a job is given another place."""
    return f"{checkpoint_root(spark)}/worklens/warehouse"


def fresh_table_name(label: str) -> str:
    """A catalog table name no earlier run has used."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
