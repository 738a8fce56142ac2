"""Spark session helpers: UTC time, AQE, and a shared folder for written state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job here relies on: instants are UTC, AQE re-plans
# joins and coalesces shuffle partitions at run time, and skewed join keys
# (the hot project holds a large share of jobs) are split by AQE.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "slotscope", driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session configured for the cost jobs (local runs
    keep all work in the driver JVM, hence its memory setting)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and written tables, shared by all executors.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). When
    neither is set, only a local-mode session may fall back to a fresh
    temporary folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="slotscope-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def new_table_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one written table."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
