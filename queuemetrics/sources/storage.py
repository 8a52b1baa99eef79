"""Where jobs keep their own files: checkpoints, staging and work databases.

The location comes from the session. A cluster names a shared folder in
``spark.checkpoint.dir``; without one, jobs that stage data refuse to run there,
because executors cannot see each other's local disks. A one-machine session (a
laptop or a test) may leave it unset and uses its warehouse folder instead.
Nothing here ever deletes a folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str):
    try:
        return spark.conf.get(key)
    except Exception:
        return None


def job_root(spark: SparkSession) -> str:
    """Shared folder for job-private files, taken from the session."""
    root = _conf(spark, CHECKPOINT_CONF)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        root = f"{warehouse.rstrip('/')}/_queuemetrics"
    ensure_checkpoint_dir(spark, root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, root: str) -> None:
    """Point ``DataFrame.checkpoint()`` at the shared folder unless the session already has one."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root.rstrip('/')}/rdd-checkpoints")


def new_job_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, never-used folder name under the job root."""
    return f"{job_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_work_database(spark: SparkSession, prefix: str = "qm") -> str:
    """Create a fresh database under the job root and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = f"{job_root(spark)}/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
