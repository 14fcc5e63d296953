"""Spark session settings and the shared work folder.

Jobs that write tables, models or stream checkpoints put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``) unless the caller
names a folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files of frames that are no longer referenced are removed by Spark.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "riskloom", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; pass an explicit output folder")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or set ``fallback`` when none is configured."""
    try:
        return checkpoint_root(spark)
    except ValueError:
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback.rstrip("/")


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored outputs: the checkpoint folder, else the SQL warehouse folder."""
    try:
        return checkpoint_root(spark)
    except ValueError:
        root = spark.conf.get("spark.sql.warehouse.dir")
        return root[len("file:"):].rstrip("/") if root.startswith("file:") else root.rstrip("/")


def work_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Folder for a job's stored output: ``out_dir`` if given, else under the shared storage root."""
    if out_dir:
        return out_dir.rstrip("/")
    return os.path.join(storage_root(spark), "riskloom", name)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, never used folder under the shared storage root for one run of a job."""
    return os.path.join(storage_root(spark), "riskloom", "runs", f"{name}-{uuid.uuid4().hex[:12]}")
