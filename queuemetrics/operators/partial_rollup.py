"""A daily rollup kept up to date from deliveries instead of being computed again.

Each delivery of interval rows is rolled up once and stored beside the earlier ones. The rollup
of a day is the merge of what its deliveries left: sums of sums and maxima of maxima. Late rows
therefore cost their own rollup, not another pass over the days that they belong to.

The table is partitioned by calendar month and delivery. A delivery that is stored again
replaces what it left before, so a failed or repeated load can't count twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import MART_SCHEMA, ROLLUP_KEYS, ROLLUP_MEASURES
from ..sources import sinks
from ..sources.tables import in_day_range
from .rollup import MERGES, rollup_measures

MONTH, DELIVERY = "row_month", "delivery"


def create_partial_rollup(spark: SparkSession, table: str) -> None:
    """Create an empty table of partial rollups, unless it exists."""
    keys = [T.StructField(k, MART_SCHEMA[k].dataType) for k in ROLLUP_KEYS]
    fields = keys + [T.StructField(out, T.LongType()) for out, _, _ in ROLLUP_MEASURES]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, `{MONTH}` date, `{DELIVERY}` bigint) "
              f"USING parquet PARTITIONED BY (`{MONTH}`, `{DELIVERY}`)")


def store_deliveries(rows: DataFrame, table: str, delivery: Column) -> None:
    """Roll up new interval rows, each under its ``delivery`` number, and store what they add.

    Give all rows of a delivery at once. Rows without a day belong to no rollup.
    """
    month = F.trunc("row_date", "month").alias(MONTH)
    partial = rows.where(F.col("row_date").isNotNull()).groupBy(*ROLLUP_KEYS, month, delivery.cast("long").alias(DELIVERY)).agg(
        *rollup_measures())
    sinks.overwrite_partitions(partial, table, MONTH)


def merged_rollup(spark: SparkSession, table: str, start, end) -> DataFrame:
    """The rollup of days ``start`` to ``end``, equal to rolling up all delivered rows at once."""
    months = F.col(MONTH).between(F.trunc(F.lit(start), "month"), F.lit(end))
    merged = [MERGES[how](out).alias(out) for out, _, how in ROLLUP_MEASURES]
    return spark.table(table).where(months & in_day_range(start, end)).groupBy(*ROLLUP_KEYS).agg(*merged)

