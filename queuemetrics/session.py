"""Spark session settings for running the jobs locally and on a cluster."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and
# coalesces small shuffle partitions at runtime, and splits skewed ones.
BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Building a 62-column plan calls thousands of column functions; recording the
    # Python call site of each one (used only in error messages) costs a JVM round
    # trip per call and several seconds per plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Stream state (one row per day and queue, kept for late rows of any age) lives
    # in RocksDB on local disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Settings for one-machine runs over small tables: keep several writers for
# day-partitioned output instead of coalescing tiny shuffles into one task, and
# list a table's day folders on the driver rather than with a Spark job. On a
# cluster, large day partitions make Spark's defaults the right choice.
LOCAL_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
}


def local_session(
    app: str = "queuemetrics",
    cores: str = "*",
    shuffle_partitions: int = 8,
    work_dir: Optional[str] = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """A local session; ``work_dir`` holds its warehouse and checkpoints when given."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in {**BASE_CONF, **LOCAL_CONF}.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
    )
    if work_dir:
        builder = (
            builder.config("spark.sql.warehouse.dir", f"{work_dir}/warehouse")
            .config("spark.checkpoint.dir", f"{work_dir}/checkpoints")
        )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
