"""Spark session settings and shared work folders.

Jobs never create a session on import; callers pass one in. :func:`build_session` is a
convenience for scripts and tests with the settings the jobs are designed for: UTC
session time zone, adaptive execution with skew-join splitting and partition
coalescing, the Spark UI off for batch runs, and DataFrame call-site capture off so
that building plans with many expressions stays cheap.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Call-site capture for DataFrame error context costs several JVM round trips per
    # Column call while plans are built; batch jobs build large plans, so it is off.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "ledgerlake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` overrides (dots as ``__``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update({k.replace("__", "."): v for k, v in conf.items()})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared work folder: ``spark.checkpoint.dir`` or the context's checkpoint dir."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return None


def work_root(spark: SparkSession) -> str:
    """Folder for tables that jobs write when the caller names no location.

    On a cluster this must be shared storage, so it comes from ``spark.checkpoint.dir``.
    Only a local-mode session without that setting gets a fresh temporary folder, which
    is then also registered as its checkpoint directory.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs write their tables under it")
    root = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under :func:`work_root` for one run."""
    return f"{work_root(spark)}/ledgerlake/{label}-{uuid.uuid4().hex[:12]}"
