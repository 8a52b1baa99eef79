"""Structured Streaming jobs over interval files as they land.

Each job reads a landing folder of mart Parquet files as a stream and writes
through ``foreachBatch`` so that a batch replayed after a failure rewrites
exactly what it wrote before:

* daily queue totals keep running sums in Spark's state store (late rows of
  any age update their day; nothing is dropped for lateness) and replace the
  touched days of a day-partitioned table with the merged totals;
* the quarantine job splits each batch into clean and failing rows, written as
  that batch's partition of two tables;
* the fact refresh job keeps arrived rows by day and reruns the call-fact refresh
  for the days a batch touches.

All jobs stop after draining the files present at start (``availableNow``)
unless a processing-time trigger is given, and resume from their checkpoint.
"""

from __future__ import annotations

from typing import Callable, Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.sizing import broadcast_if_small
from ..plans.data_quality import clean_interval_rows, flag_interval_rows, quarantined_interval_rows
from ..plans.refresh import refresh_day_set
from ..schemas import MART_SCHEMA
from ..sources import landing, sinks
from ..sources.storage import ensure_checkpoint_dir, job_root

TOTAL_MEASURES = ("entered", "accepted", "abandoned", "abandoned_invite")
TOTALS_SCHEMA = T.StructType(
    [T.StructField("row_date", T.DateType()), T.StructField("vq_name", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in TOTAL_MEASURES]
    + [T.StructField("interval_rows", T.LongType())]
)


def interval_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """The landing folder as a stream of mart rows, oldest files first."""
    reader = spark.readStream.schema(MART_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def daily_queue_totals(intervals: DataFrame) -> DataFrame:
    """Running calls per day and queue (NULL queue is one group); batch or streaming input."""
    return (
        intervals.where(F.col("row_date").isNotNull())
        .groupBy("row_date", "vq_name")
        .agg(*[F.sum(c).alias(c) for c in TOTAL_MEASURES], F.count(F.lit(1)).alias("interval_rows"))
    )


def _start(
    frame: DataFrame, batch_fn: Callable, checkpoint: str, output_mode: str, processing_time: Optional[str]
) -> StreamingQuery:
    writer = frame.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def merge_day_totals(target_table: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: fold updated (day, queue) totals into the day-partitioned table."""

    def merge(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        updates = updates.persist()
        try:
            days = [r[0] for r in updates.select("row_date").distinct().collect()]
            if not days:
                return
            current = spark.table(target_table).where(F.col("row_date").isin(days))
            keys = broadcast_if_small(updates.select(F.col("row_date").alias("_d"), F.col("vq_name").alias("_q")))
            untouched = current.join(
                keys, (current["row_date"] == keys["_d"]) & current["vq_name"].eqNullSafe(keys["_q"]), "left_anti"
            )
            # The merged days are cut from the table's lineage before those days are overwritten.
            merged = untouched.unionByName(updates.select(*TOTALS_SCHEMA.fieldNames())).checkpoint(eager=True)
            sinks.overwrite_partitions(merged, target_table, "row_date")
        finally:
            updates.unpersist()

    return merge


def start_daily_queue_totals(
    spark: SparkSession,
    landing_dir: str,
    target_table: str,
    checkpoint: Optional[str] = None,
    max_files_per_trigger: Optional[int] = None,
    processing_time: Optional[str] = None,
) -> StreamingQuery:
    """Keep ``target_table`` (partitioned by day) holding running daily totals per queue."""
    checkpoint = checkpoint or f"{job_root(spark)}/streams/{target_table}"
    ensure_checkpoint_dir(spark, job_root(spark))
    sinks.create_partitioned_table(spark, target_table, TOTALS_SCHEMA, "row_date")
    totals = daily_queue_totals(interval_stream(spark, landing_dir, max_files_per_trigger))
    return _start(totals, merge_day_totals(target_table), checkpoint, "update", processing_time)


def _batch_key(stream: str, batch_id: int) -> Column:
    """A hash of the stream and its batch number.

    Batch numbers restart with every new checkpoint, so on their own they would make
    one stream overwrite the batches of another.
    """
    return F.xxhash64(F.lit(stream), F.lit(batch_id))


def _with_batch(df: DataFrame, stream: str, batch_id: int) -> DataFrame:
    """Add the batch's partition key."""
    return df.withColumn("batch_id", _batch_key(stream, batch_id))


def split_batch(clean_table: str, quarantine_table: str, stream: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: clean rows and failing rows become this batch's partition of each table.

    ``stream`` names the stream across restarts: the location of its checkpoint.
    """

    def split(batch: DataFrame, batch_id: int) -> None:
        # Reading the batch's files twice costs less than caching all their columns.
        flagged = flag_interval_rows(batch)
        clean = _with_batch(clean_interval_rows(flagged), stream, batch_id)
        failing = _with_batch(quarantined_interval_rows(flagged), stream, batch_id)
        sinks.overwrite_partitions(clean, clean_table, "batch_id", gather=False)
        # Failing rows are few in each file; they are dealt evenly to as many writers as they need.
        sinks.overwrite_partitions(failing.hint("rebalance"), quarantine_table, "batch_id", gather=False)

    return split


def start_interval_quarantine(
    spark: SparkSession,
    landing_dir: str,
    clean_table: str,
    quarantine_table: str,
    checkpoint: Optional[str] = None,
    max_files_per_trigger: Optional[int] = None,
    processing_time: Optional[str] = None,
) -> StreamingQuery:
    """Validate arriving rows: clean rows to ``clean_table``, failing ones (per check) to ``quarantine_table``."""
    checkpoint = checkpoint or f"{job_root(spark)}/streams/{quarantine_table}"
    batch_id = T.StructField("batch_id", T.LongType())
    sinks.create_partitioned_table(spark, clean_table, T.StructType(MART_SCHEMA.fields + [batch_id]), "batch_id")
    sinks.create_partitioned_table(
        spark,
        quarantine_table,
        T.StructType(MART_SCHEMA.fields + [T.StructField("problem", T.StringType()), batch_id]),
        "batch_id",
    )
    stream = interval_stream(spark, landing_dir, max_files_per_trigger)
    return _start(stream, split_batch(clean_table, quarantine_table, checkpoint), checkpoint, "append", processing_time)


def refresh_touched_days(
    mart_table: str, dim: DataFrame, fact_table: str, stream: str, use_original_client: bool = True
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: land the batch by day, then rebuild the fact days it touched, each under its month's run."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        key = _batch_key(stream, batch_id)
        landing.land_rows(batch, mart_table, key)
        days = landing.delivered_days(spark, mart_table, key)
        if days:
            stamp = F.lit(landing.newest_landed_day(spark, mart_table))
            refresh_day_set(landing.landed_days(spark, mart_table, days), dim, fact_table, days, use_original_client, stamp)

    return refresh


def start_fact_refresh_by_arrival(
    spark: SparkSession,
    landing_dir: str,
    dim: DataFrame,
    fact_table: str,
    checkpoint: Optional[str] = None,
    use_original_client: bool = True,
    max_files_per_trigger: Optional[int] = None,
    processing_time: Optional[str] = None,
    mart_table: Optional[str] = None,
) -> StreamingQuery:
    """Keep ``fact_table`` current: each arriving batch refreshes the days it touches.

    Arrived rows are kept by day in ``mart_table`` (by default the fact's name with ``_landed``),
    so a batch reads back its own days and not the whole landing folder.
    """
    checkpoint = checkpoint or f"{job_root(spark)}/streams/{fact_table}"
    mart_table = mart_table or f"{fact_table}_landed"
    landing.create_landed_mart(spark, mart_table)
    stream = interval_stream(spark, landing_dir, max_files_per_trigger)
    refresh = refresh_touched_days(mart_table, dim, fact_table, checkpoint, use_original_client)
    return _start(stream, refresh, checkpoint, "append", processing_time)
