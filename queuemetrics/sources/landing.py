"""Interval rows as they land: kept by day, so that a refresh reads only the days it rebuilds.

The landed mart is a table partitioned by the rows' day and by the batch that delivered them. A
batch writes its own partitions, so a batch that is delivered again replaces what it wrote
before, and late rows join their day without touching the files of earlier ones.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable, Optional

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import MART_SCHEMA
from . import sinks

BATCH = "arrival_batch"
_FOOTER_SETTINGS = {"spark.sql.sources.useV1SourceList": "", "spark.sql.parquet.aggregatePushdown": "true"}


def create_landed_mart(spark: SparkSession, table: str) -> None:
    """Create an empty landed mart, unless it exists."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in MART_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, `{BATCH}` bigint) USING parquet PARTITIONED BY (`{sinks.DAY}`, `{BATCH}`)")


def land_rows(rows: DataFrame, table: str, batch: Column) -> None:
    """Store one delivery. ``batch`` is its number; the same number again replaces the delivery."""
    sinks.overwrite_partitions(rows.withColumn(BATCH, batch.cast("long")), table)


def delivered_days(spark: SparkSession, table: str, batch: Column) -> list[dt.date]:
    """The days that one delivery has rows for, from the names of its partitions."""
    return sinks.table_days(spark, table, named=F.col("partition").endswith(F.concat(F.lit(f"/{BATCH}="), batch.cast("string"))))


def landed_days(spark: SparkSession, table: str, days: Iterable[dt.date]) -> DataFrame:
    """The landed rows of the given days; other days are neither listed nor read."""
    return spark.table(table).where(F.col(sinks.DAY).isin(sorted(days))).select(*MART_SCHEMA.fieldNames())


def newest_landed_day(spark: SparkSession, table: str) -> Optional[dt.date]:
    """The newest day of a landed mart, from the names of its partitions."""
    return max(sinks.table_days(spark, table), default=None)


def newest_day_of_files(spark: SparkSession, path: str, day_column: str = sinks.DAY) -> Optional[dt.date]:
    """The newest day in Parquet files, from the statistics in their footers.

    Files whose writer left out the statistics, or that have none because a whole row group
    lacks its day, are scanned instead.
    """
    newest = F.max(day_column)
    before = {key: spark.conf.get(key) for key in _FOOTER_SETTINGS}
    try:
        for key, value in _FOOTER_SETTINGS.items():
            spark.conf.set(key, value)
        return spark.read.parquet(path).agg(newest).first()[0]
    except Py4JJavaError:
        # Whatever else may be wrong with the files shows again in the scan.
        pass
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.parquet(path).agg(newest).first()[0]
