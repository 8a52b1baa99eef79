"""Readers for the call-centre tables.

Tables are Parquet datasets named after the table inside one folder
(``<folder>/<name>.parquet``). Each reader returns a lazy DataFrame, so filters
and column choices written later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

QUEUE_INTERVAL = "queue_interval"
QUEUE_ATTRIBUTES = "queue_attributes"
CALL_FACT = "vq_call_fact"
REFRESH_REQUESTS = "refresh_requests"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def queue_interval(spark: SparkSession, folder: str) -> DataFrame:
    """The interval mart: one row per half-hour interval, queue and attribute combination."""
    return read_table(spark, folder, QUEUE_INTERVAL)


def queue_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The type-2 queue dimension, with source-record copies."""
    return read_table(spark, folder, QUEUE_ATTRIBUTES)


def call_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The 62-column call fact as it stands."""
    return read_table(spark, folder, CALL_FACT)


def refresh_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requested refresh runs."""
    return read_table(spark, folder, REFRESH_REQUESTS)


def in_day_range(start, end, column: str = "row_date") -> Column:
    """Inclusive day-range predicate; a NULL day never matches."""
    return F.col(column).between(F.lit(start), F.lit(end))


def scan_interval_range(mart: DataFrame, start, end) -> DataFrame:
    """Mart rows whose ``row_date`` lies in ``[start, end]``.

    On a mart partitioned by ``row_date`` this prunes partitions; on a flat
    Parquet file it becomes a pushed-down row-group filter.
    """
    return mart.where(in_day_range(start, end))
