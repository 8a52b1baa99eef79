"""Day-partitioned catalog tables and the repeatable replacement of a day range.

A refresh replaces every day of its window: days the new data covers get the
new rows, and days it does not cover end up empty, exactly as a delete followed
by an insert would leave them. The new rows are computed and stored first; only
then are the days they cover overwritten and the other days of the window dropped
as partitions (Spark removes a managed table's partition data itself). A refresh
that fails while computing leaves the table as it was, and rerunning a window gives
the same table. The replacement is not atomic across days and assumes one writer
per table, which is how a scheduled refresh runs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_
from typing import Iterable, Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.fingerprint import FINGERPRINT, row_fingerprint
from .storage import new_job_dir

DAY = "row_date"
_DROP_BATCH = 400


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_day_table(spark: SparkSession, table: str, schema: T.StructType, day_column: str = DAY) -> None:
    """Create an empty Parquet table partitioned by day, unless it exists."""
    if table_exists(spark, table):
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY (`{day_column}`)")


def save_day_table(df: DataFrame, table: str, day_column: str = DAY) -> None:
    """Write ``df`` as a new day-partitioned Parquet table."""
    _gathered(df, day_column).write.format("parquet").partitionBy(day_column).saveAsTable(table)


def table_days(spark: SparkSession, table: str, day_column: str = DAY, named: Optional[Column] = None) -> list[dt.date]:
    """Days present as partitions of ``table`` (catalog metadata, one entry per partition).

    ``named`` is a condition on the names of the partitions, in the column ``partition``.
    """
    days = []
    partitions = spark.sql(f"SHOW PARTITIONS {table}")
    for row in (partitions if named is None else partitions.where(named)).collect():
        for part in row[0].split("/"):
            key, _, value = part.partition("=")
            if key == day_column and value not in ("", "__HIVE_DEFAULT_PARTITION__"):
                days.append(dt.date.fromisoformat(value))
    return days


def drop_days(spark: SparkSession, table: str, days: Iterable[dt.date], day_column: str = DAY) -> int:
    """Drop the given day partitions of ``table``; returns how many were dropped."""
    days = sorted(set(days))
    for i in range(0, len(days), _DROP_BATCH):
        specs = ", ".join(f"PARTITION (`{day_column}` = DATE'{d.isoformat()}')" for d in days[i : i + _DROP_BATCH])
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    return len(days)


def guard_day_range(df: DataFrame, start, end, day_column: str = DAY) -> DataFrame:
    """Fail the write if any row lies outside ``[start, end]``; costs no extra pass."""
    inside = F.col(day_column).between(F.lit(start), F.lit(end))
    checked = F.when(inside, F.col(day_column)).otherwise(
        F.raise_error(F.lit(f"row outside the refresh window {start}..{end}"))
    )
    return df.withColumn(day_column, checked.cast("date"))


def _day_prints(rows: DataFrame, columns: Sequence[str], day_column: str) -> dict:
    """A fingerprint of each day's rows that doesn't depend on their order; one entry per calendar day."""
    printed = rows.withColumns(row_fingerprint([F.col(c) for c in columns]))
    sums = [F.sum(F.col(c).cast("decimal(20,0)")) for c in FINGERPRINT]
    return {row[0]: tuple(row)[1:] for row in printed.groupBy(day_column).agg(F.count(F.lit(1)), *sums).collect()}


def _swap_in(df: DataFrame, table: str, old_days: Iterable[dt.date], day_column: str, only_changed: bool = False) -> DataFrame:
    """Store ``df``, overwrite the days it covers and drop those of ``old_days`` it lacks.

    With ``only_changed``, days whose rows are what they were are left alone. Returns the
    stored rows. ``df`` may read ``table``: it is computed before any day changes.
    """
    spark = df.sparkSession
    path = new_job_dir(spark, "replacement")
    df.write.parquet(path)
    fresh = spark.read.schema(df.schema).parquet(path)
    covered = {row[0] for row in fresh.select(day_column).distinct().collect()}
    changed = covered
    if only_changed:
        columns = spark.table(table).columns
        new, old = (_day_prints(rows, columns, day_column) for rows in (fresh, spark.table(table).where(F.col(day_column).isin(covered))))
        changed = {day for day in covered if new[day] != old.get(day)}
    if changed:
        overwrite_partitions(fresh if changed == covered else fresh.where(F.col(day_column).isin(changed)), table, day_column)
    drop_days(spark, table, [d for d in old_days if d not in covered], day_column)
    return fresh


def replace_day_range(df: DataFrame, table: str, start, end, day_column: str = DAY, only_changed: bool = False) -> DataFrame:
    """Replace days ``start``..``end`` of ``table`` with the rows of ``df``; returns them as stored.

    With ``only_changed``, days that already hold exactly these rows keep their files.
    """
    old = [d for d in table_days(df.sparkSession, table, day_column) if start <= d <= end]
    return _swap_in(guard_day_range(df, start, end, day_column), table, old, day_column, only_changed)


def replace_days(df: DataFrame, table: str, days: Sequence[dt.date], day_column: str = DAY) -> None:
    """Replace exactly ``days`` of ``table`` with the rows of ``df`` (days without rows end up empty)."""
    wanted = set(days)
    old = [d for d in table_days(df.sparkSession, table, day_column) if d in wanted]
    listed = F.col(day_column).isin(sorted(wanted))
    checked = F.when(listed, F.col(day_column)).otherwise(F.raise_error(F.lit("row outside the days being replaced")))
    _swap_in(df.withColumn(day_column, checked.cast("date")), table, old, day_column)


def update_day_range(
    spark: SparkSession, table: str, start, end, assignments: dict, day_column: str = DAY
) -> int:
    """Rewrite columns of the rows in days ``start``..``end``; rows of other days are not touched.

    ``assignments`` maps column names to Column expressions over the table's
    columns. Returns the rows rewritten.
    """
    current = spark.table(table).where(F.col(day_column).between(F.lit(start), F.lit(end)))
    return replace_day_range(current.withColumns(assignments), table, start, end, day_column).count()


def update_changed_days(rows: DataFrame, table: str, assignments: dict, day_column: str = DAY) -> list[tuple[dt.date, int, int]]:
    """Rewrite columns of ``table``, but only on the days on which a value changes.

    ``rows`` are all rows of the days in question, read from ``table``; they may have further
    columns for the expressions in ``assignments``. Returns each rewritten day with its changed
    rows and all its rows. The files of the other days stay as they are.
    """
    spark = rows.sparkSession
    same = [F.col(column).eqNullSafe(value) for column, value in assignments.items()]
    counts = rows.groupBy(day_column).agg(F.count_if(~reduce(and_, same)).alias("changed"), F.count(F.lit(1)).alias("total"))
    # At most one row per calendar day.
    changed = sorted(tuple(r) for r in counts.where("changed > 0").collect())
    if changed:
        days = [day for day, _, _ in changed]
        new = rows.where(F.col(day_column).isin(days)).withColumns(assignments).select(*spark.table(table).columns)
        replace_days(new, table, days, day_column)
    return changed


def create_partitioned_table(spark: SparkSession, table: str, schema: T.StructType, partition_column: str) -> None:
    """Create an empty Parquet table partitioned by ``partition_column``, unless it exists."""
    create_day_table(spark, table, schema, partition_column)


def _gathered(df: DataFrame, partition_column: str) -> DataFrame:
    """``df`` with the rows of each partition brought together, so that a partition gets few files.

    Adaptive execution also splits large partitions over several writers. Where it is off, as
    Spark has it in streams that keep state, it would ignore the hint and every task would write
    a file for every day.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return df.hint("rebalance", partition_column)
    return df.repartition(partition_column)


def overwrite_partitions(df: DataFrame, table: str, partition_column: str = DAY, gather: bool = True) -> None:
    """Replace exactly the partitions of ``table`` that ``df`` has rows for (dynamic overwrite).

    New files are written before old ones are replaced, so a failed write
    leaves the previous partitions in place. Used where every partition to
    replace has at least one new row, such as one stream batch. Without ``gather``
    every task writes its rows as they are, which saves moving them where all belong
    to one partition.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        order = spark.table(table).columns
        rows = df.select(*order)
        (_gathered(rows, partition_column) if gather else rows).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)
