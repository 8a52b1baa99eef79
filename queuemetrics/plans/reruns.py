"""Which days of the call fact have to be refreshed again, and the job that does so.

Interval rows arrive up to weeks late. A refresh picks them up only when their day is run
again, so the fact falls behind the mart day by day. A day of the mart is stale when the fact
has no row for it (missing), or when interval rows landed after the day's freshness stamp
(late). Unbroken stretches of stale days become windows that a refresh can run as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from .refresh import run_refresh_requests


def stale_days(mart: DataFrame, fact: DataFrame) -> DataFrame:
    """Days of the mart that the fact lacks (``missing``) or that rows reached after their stamp (``late_rows``).

    The mart is reduced to row counts per day and arrival day before it meets the fact's stamps,
    so only a few rows per calendar day are joined, whatever the size of either table.
    """
    arrivals = mart.where(F.col("row_date").isNotNull()).groupBy("row_date", F.to_date("loaded_at").alias("arrived")).agg(
        F.count(F.lit(1)).alias("n"))
    stamps = fact.groupBy("row_date").agg(F.max("skilldatalastupdatedate").alias("stamp"), F.lit(True).alias("present"))
    late = F.sum(F.when(F.col("arrived") > F.col("stamp"), F.col("n")).otherwise(0))
    days = arrivals.join(stamps, "row_date", "left").groupBy("row_date").agg(
        F.max("present").isNull().alias("missing"), late.alias("late_rows"))
    return days.where(F.col("missing") | (F.col("late_rows") > 0))


def plan_stale_day_reruns(mart: DataFrame, fact: DataFrame, switch: dt.date = C.OFFERED_FORMULA_SWITCH) -> DataFrame:
    """One window per unbroken run of stale days, with its missing days and late rows.

    A run's start picks its formulas, so no window crosses ``switch``: days before and after it
    are numbered apart. Within a run of days, the day minus its number stays the same.
    """
    era = Window.partitionBy(F.col("row_date") >= F.lit(switch)).orderBy("row_date")
    numbered = stale_days(mart, fact).withColumn("number", F.row_number().over(era))
    return numbered.groupBy((F.col("row_date") >= F.lit(switch)).alias("era"), F.date_sub("row_date", F.col("number")).alias("stretch")).agg(
        F.min("row_date").alias("start_date"), F.max("row_date").alias("end_date"),
        F.count_if("missing").alias("missing_days"), F.sum("late_rows").alias("late_rows"),
    ).select("start_date", "end_date", "missing_days", "late_rows")


def refresh_stale_days(
    mart: DataFrame, dim: DataFrame, fact_table: str, summary_table: str, use_original_client: bool = True
) -> DataFrame:
    """Refresh every stale window of ``fact_table`` and its days of the summary; returns the windows and what they hold.

    All windows are built in one plan. Days without reportable calls stay empty and so are
    planned again; so are days with rows that landed after the mart's newest day, which is the
    stamp that a refresh writes.
    """
    spark = mart.sparkSession
    # The plan is fixed before the fact changes. It has at most one row per two calendar days.
    planned = plan_stale_day_reruns(mart, spark.table(fact_table)).collect()
    windows = spark.createDataFrame(
        [(number, *row) for number, row in enumerate(sorted(planned), start=1)],
        "request_id long, start_date date, end_date date, missing_days long, late_rows long",
    )
    requests = windows.select(
        "request_id", "start_date", "end_date", F.lit(int(use_original_client)).alias("use_original_ent_client"),
        F.timestamp_seconds("request_id").cast("timestamp_ntz").alias("requested_at"))
    held = run_refresh_requests(mart, dim, requests, fact_table, summary_table)
    return windows.join(held, "request_id").select(
        "start_date", "end_date", "missing_days", "late_rows", "fact_rows", "offered", "handled", "abandoned")
