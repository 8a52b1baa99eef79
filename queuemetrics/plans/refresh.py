"""The repeatable refresh of the call fact and its daily summary.

``refresh_call_fact`` rebuilds one window of the fact from the interval mart
and replaces that window in a day-partitioned table; ``refresh_summary_day``
rebuilds the matching window of the daily summary. Both replace whole days,
so rerunning a window leaves the tables as one run would.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config as C
from ..functions.call_metrics import Regime
from ..operators.fact import build_call_fact, build_call_fact_by_month, fact_from_labelled, fact_row_counts, labelled_rollup
from ..functions.cleansing import scrub_client_name
from ..operators.dimension import build_lob_map, dedupe_attributes, queue_exceptions
from ..operators.rollup import freshness_stamp, rollup_intervals
from ..operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small, within_rows
from ..schemas import FACT_SCHEMA, SUMMARY_COLUMNS, SUMMARY_KEYS, SUMMARY_MAXIMA, SUMMARY_SUMS
from ..sources import sinks
from ..sources.tables import in_day_range


@dataclass(frozen=True)
class RefreshResult:
    window: C.RunWindow
    fact_table: str
    summary_table: Optional[str]
    message: str = "refresh completed"


def summarize_day(fact: DataFrame, start=None, end=None) -> DataFrame:
    """Daily summary by day, LOB, client and segment: maxima of the max/stamp columns, sums of the rest."""
    rows = fact if start is None else fact.where(in_day_range(start, end))
    aggs = [F.max(c).alias(c) for c in SUMMARY_MAXIMA] + [F.sum(c).alias(c) for c in SUMMARY_SUMS]
    return rows.groupBy(*SUMMARY_KEYS).agg(*aggs).select(*SUMMARY_COLUMNS)


def summary_schema(fact_schema: T.StructType = FACT_SCHEMA) -> T.StructType:
    """Schema of the daily summary table, typed like the fact columns it aggregates."""
    by_name = {f.name: f.dataType for f in fact_schema.fields}
    return T.StructType([T.StructField(c, by_name[c], True) for c in SUMMARY_COLUMNS])


def refresh_summary_day(fact: DataFrame, summary_table: str, start, end) -> DataFrame:
    """Replace days ``start``..``end`` of the summary table with a fresh summary of ``fact``.

    Days whose summary stays the same are not rewritten, so jobs that follow changed files see
    only the days that changed.
    Returns the summary rows of the window as the table now holds them.
    """
    spark = fact.sparkSession
    sinks.create_day_table(spark, summary_table, summary_schema())
    sinks.replace_day_range(summarize_day(fact, start, end), summary_table, start, end, only_changed=True)
    return spark.table(summary_table).where(in_day_range(start, end)).select(*SUMMARY_COLUMNS)


def refresh_call_fact(
    mart: DataFrame,
    dim: DataFrame,
    fact_table: str,
    window: C.RunWindow,
    summary_table: Optional[str] = None,
    stamp: Optional[Column] = None,
) -> RefreshResult:
    """Rebuild ``window`` of the call fact from the mart and replace it in ``fact_table``.

    Days of the window without reportable calls end up empty. When
    ``summary_table`` is given, the same window of the daily summary is rebuilt
    from the refreshed fact. Raises on failure; a rerun repairs a partial run.
    """
    spark = mart.sparkSession
    sinks.create_day_table(spark, fact_table, FACT_SCHEMA)
    fresh = build_call_fact(mart, dim, window, stamp)
    sinks.replace_day_range(fresh, fact_table, window.start, window.end)
    if summary_table:
        refresh_summary_day(spark.table(fact_table), summary_table, window.start, window.end)
    return RefreshResult(window, fact_table, summary_table)


def refresh_day_set(
    mart: DataFrame,
    dim: DataFrame,
    fact_table: str,
    days: list[dt.date],
    use_original_client: bool = True,
    stamp: Optional[Column] = None,
) -> list[dt.date]:
    """Rebuild just ``days`` of the fact, each as part of the run covering its calendar month.

    One plan serves any set of days: rows take the regime and exceptions of
    their month's run, which is how a monthly refresh cadence would have
    written them. Days without reportable calls end up empty.
    """
    days = sorted(set(days))
    if not days:
        return days
    spark = mart.sparkSession
    sinks.create_day_table(spark, fact_table, FACT_SCHEMA)
    stamp = freshness_stamp(mart) if stamp is None else stamp
    picked = mart.where(F.col("row_date").isin(days))
    fresh = build_call_fact_by_month(
        picked, dim, days[0], days[-1], use_original_client, stamp, first_run_start=days[0].replace(day=1)
    )
    sinks.replace_days(fresh, fact_table, days)
    return days


def scrub_clients_in_range(spark: SparkSession, fact_table: str, start, end) -> DataFrame:
    """Scrub ``ent_client`` and ``or_ent_client`` of fact rows already in days ``start``..``end``.

    Repairs rows that still hold control characters or outer spaces, without rebuilding their
    days from the mart. Returns the repaired days with their repaired rows (``scrubbed_rows``)
    and all their rows; days without such rows are not rewritten.
    """
    rows = spark.table(fact_table).where(in_day_range(start, end))
    done = sinks.update_changed_days(rows, fact_table, {c: scrub_client_name(c) for c in ("ent_client", "or_ent_client")})
    return spark.createDataFrame(done, "row_date date, scrubbed_rows long, total_rows long")


def stage_frames(mart: DataFrame, dim: DataFrame, window: C.RunWindow) -> dict[str, DataFrame]:
    """The refresh's intermediate tables by name, not computed yet."""
    return {
        "distinct_attributes": dedupe_attributes(dim),
        "queue_exceptions": queue_exceptions(dim, window.start),
        "daily_rollup": rollup_intervals(mart, window.start, window.end),
        "lob_map": build_lob_map(dim),
    }


def register_stage_views(mart: DataFrame, dim: DataFrame, window: C.RunWindow, prefix: str = "") -> dict[str, DataFrame]:
    """Register the refresh's intermediate tables as temporary views for inspection.

    The view names are those of ``stage_frames`` after ``prefix``. They stay lazy: a view is
    computed only when queried.
    """
    stages = stage_frames(mart, dim, window)
    for name, df in stages.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
    return stages


def number_by_time(df: DataFrame, time: str, tie: str, name: str) -> DataFrame:
    """Number rows 1, 2, 3... by ``time`` (nulls first) and ``tie`` without moving all into one task.

    Each day's rows are numbered on their own and follow the rows of all earlier
    days. The running count of days has one row per calendar day.
    """
    dated = df.withColumn("_day", F.to_date(time))
    days = dated.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    offsets = days.select(F.col("_day").alias("_of"), F.coalesce(earlier, F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_day").orderBy(time, tie))
    return (
        dated.withColumn("_within", within)
        .join(F.broadcast(offsets), F.col("_day").eqNullSafe(F.col("_of")))
        .withColumn(name, (F.col("_offset") + F.col("_within")).cast("int"))
        .drop("_day", "_of", "_within", "_offset")
    )


def _has_valid_window() -> Column:
    return F.coalesce(F.col("start_date") <= F.col("end_date"), F.lit(False))


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Requests with a valid window, numbered in the order in which they run (``run_order``)."""
    return number_by_time(requests.where(_has_valid_window()), "requested_at", "request_id", "run_order")


def plan_refresh_requests(requests: DataFrame, switch: dt.date = C.OFFERED_FORMULA_SWITCH) -> DataFrame:
    """Validate requests, fix their run order and say which formula regime each run uses."""
    rejected = requests.where(~_has_valid_window()).withColumn("run_order", F.lit(None).cast("int"))
    return accepted_requests(requests).unionByName(rejected).select(
        "request_id",
        F.col("run_order").isNotNull().alias("accepted"),
        "run_order",
        F.when(F.col("run_order").isNotNull(), F.col("start_date") >= F.lit(switch)).alias("new_formulas"),
    )


def run_refresh_requests(
    mart: DataFrame, dim: DataFrame, requests: DataFrame, fact_table: str, summary_table: str
) -> DataFrame:
    """Bring both tables to the state that running all accepted requests in order leaves.

    A later run replaces whole days of an earlier one, so what a day finally holds
    depends only on the last run that covers it. Each day is therefore built once,
    under that run's start and client flag, in one plan for all requests.

    Returns one row per accepted request with what its window holds afterwards;
    ``kept_days`` counts its calendar days that no later run covers.
    """
    spark = mart.sparkSession
    sinks.create_day_table(spark, fact_table, FACT_SCHEMA)
    sinks.create_day_table(spark, summary_table, summary_schema())
    covered = accepted_requests(requests).select(
        "request_id", "run_order", "start_date", (F.col("use_original_ent_client") == 1).alias("original"),
        F.explode(F.sequence("start_date", "end_date")).alias("row_date"),
    )
    last_runs = covered.groupBy("row_date").agg(F.max(F.struct("run_order", "start_date", "original")).alias("run")).select(
        "row_date", F.col("run.run_order").alias("_last_run"), F.col("run.start_date").alias("_run_start"),
        F.col("run.original").alias("_original"),
    )
    present = [*mart.agg(F.min("row_date"), F.max("row_date")).first(), *sinks.table_days(spark, fact_table)]
    present = [day for day in present if day is not None]
    days = []
    if present:
        days = [r[0] for r in last_runs.where(in_day_range(min(present), max(present))).select("row_date").collect()]
    if days:
        fits = within_rows(dim, DEFAULT_BROADCAST_ROWS)
        labelled = labelled_rollup(mart, dim, min(days), max(days), fits=fits).join(broadcast_if_small(last_runs), "row_date")
        run_start = F.col("_run_start")
        fresh = fact_from_labelled(
            labelled, dim, Regime.for_run_start(run_start), run_start, F.col("_original"), freshness_stamp(mart), fits=fits
        )
        sinks.replace_days(fresh, fact_table, days)
        refreshed = spark.table(fact_table).where(F.col("row_date").isin(days))
        sinks.replace_days(summarize_day(refreshed), summary_table, days)

    totals = ("offered", "handled", "abandoned")
    fact_days = spark.table(fact_table).groupBy("row_date").agg(
        F.count(F.lit(1)).alias("fact_rows"), *[F.sum(c).alias(c) for c in totals])
    # Which spelling of a client a day keeps is arbitrary, so summary rows are counted without regard to case.
    summary_days = spark.table(summary_table).select(*SUMMARY_KEYS).withColumn(
        "ent_client", F.lower("ent_client")).distinct().groupBy("row_date").agg(F.count(F.lit(1)).alias("summary_rows"))
    by_day = covered.join(last_runs.select("row_date", "_last_run"), "row_date").join(
        fact_days, "row_date", "left").join(summary_days, "row_date", "left")
    return by_day.groupBy("request_id", "run_order").agg(
        F.coalesce(F.sum("fact_rows"), F.lit(0)).alias("fact_rows"),
        *[F.sum(c).cast("long").alias(c) for c in totals],
        F.coalesce(F.sum("summary_rows"), F.lit(0)).alias("summary_rows"),
        F.count_if(F.col("run_order") == F.col("_last_run")).alias("kept_days"),
    )


def distinct_loss_audit(mart: DataFrame, dim: DataFrame, window: C.RunWindow) -> DataFrame:
    """Per day: offered calls before and after the final case-insensitive de-duplication.

    One pass: each fact row counts the reportable rows it merges, so the offered
    total before the de-duplication is the sum of offered x copies.
    """
    fits = within_rows(dim, DEFAULT_BROADCAST_ROWS)
    labelled = labelled_rollup(mart, dim, window.start, window.end, fits=fits)
    fact = fact_row_counts(
        labelled, dim, Regime.for_window(window), F.lit(window.start), window.use_original_client, ["row_date", "offered"], fits=fits)
    per_day = fact.groupBy("row_date").agg(
        F.sum(F.col("offered") * F.col("copies")).alias("before"), F.sum("offered").alias("after")
    )
    return per_day.select("row_date", "before", "after", (F.col("before") - F.col("after")).alias("lost"))


def window_split_difference(mart: DataFrame, dim: DataFrame, start, end, use_original_client: bool = True) -> DataFrame:
    """Days where one long refresh of ``[start, end]`` differs from month-by-month refreshes.

    One pass: every labelled rollup row is evaluated under both runs (the long
    one starting on ``start`` and the one covering its month), with the run
    label kept apart through the de-duplication.
    """
    fits = within_rows(dim, DEFAULT_BROADCAST_ROWS)
    labelled = labelled_rollup(mart, dim, start, end, fits=fits)
    both = labelled.withColumn("_run", F.explode(F.array(F.lit("long"), F.lit("monthly"))))
    month_start = F.greatest(F.trunc(F.col("row_date"), "month"), F.lit(start))
    run_start = F.when(F.col("_run") == F.lit("long"), F.lit(start)).otherwise(month_start)
    fact = fact_row_counts(
        both, dim, Regime.for_run_start(run_start), run_start, use_original_client, ["row_date", "offered"], run=["_run"], fits=fits)
    per_day = fact.groupBy("row_date").agg(
        F.sum(F.when(F.col("_run") == F.lit("long"), F.col("offered"))).alias("long"),
        F.sum(F.when(F.col("_run") == F.lit("monthly"), F.col("offered"))).alias("monthly"),
    )
    return per_day.where(~F.col("long").eqNullSafe(F.col("monthly"))).select(
        "row_date", "long", "monthly", (F.col("long") - F.col("monthly")).alias("difference")
    )


def client_attribution_shift(mart: DataFrame, dim: DataFrame, start, end) -> DataFrame:
    """Offered calls per month and client under either client flag, and how many move between them.

    One pass: every labelled rollup row is reported under both flags, kept apart
    through the de-duplication. Spellings of a client that differ in case are one.
    """
    fits = within_rows(dim, DEFAULT_BROADCAST_ROWS)
    labelled = labelled_rollup(mart, dim, start, end, fits=fits)
    both = labelled.withColumn("_original", F.explode(F.array(F.lit(True), F.lit(False))))
    client = F.lower(scrub_client_name("ent_client")).alias("client_key")
    fact = fact_row_counts(
        both, dim, Regime.for_window(C.RunWindow(start, end)), F.lit(start), F.col("_original"),
        [F.trunc("row_date", "month").alias("month"), client, "offered"], run=["_original"], fits=fits)
    original = F.when(F.col("_original"), F.col("offered"))
    toll_free = F.when(~F.col("_original"), F.col("offered"))
    per_client = fact.groupBy("month", "client_key").agg(
        F.coalesce(F.sum(original), F.lit(0)).cast("long").alias("offered_original"),
        F.coalesce(F.sum(toll_free), F.lit(0)).cast("long").alias("offered_tollfree"),
    )
    return per_client.withColumn("moved", F.col("offered_tollfree") - F.col("offered_original"))
