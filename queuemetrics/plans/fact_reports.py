"""Operational reports over the call fact.

Every report aggregates first (per day, week or month) and only then applies
windows, so a window partition holds one row per calendar period of one queue
or LOB, never raw fact rows. Ratios are NULL when their denominator is NULL
or 0; sums skip NULLs and are NULL when every input is NULL.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleansing import client_key, is_countable_client, scrub_client_name


def ratio(numerator, denominator) -> Column:
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(den != F.lit(0), num.cast("double") / den.cast("double"))


def month_of(day: str = "row_date") -> Column:
    return F.trunc(F.col(day), "month")


def week_of(day: str = "row_date") -> Column:
    """The Monday on or before the day."""
    return F.trunc(F.col(day), "week")


def day_number(day: str = "row_date") -> Column:
    return F.unix_date(F.col(day))


def daily_calls_by_lob(fact: DataFrame) -> DataFrame:
    """Offered, handled and abandoned calls per day and LOB."""
    return fact.groupBy("row_date", "lob").agg(
        F.sum("offered").alias("offered"), F.sum("handled").alias("handled"), F.sum("abncalls").alias("abncalls")
    )


def service_level_by_lob_day(fact: DataFrame) -> DataFrame:
    """Share of offered calls answered within the service threshold, per day and LOB."""
    daily = fact.groupBy("row_date", "lob").agg(F.sum("acceptable").alias("acceptable"), F.sum("offered").alias("offered"))
    return daily.withColumn("service_level", ratio("acceptable", "offered"))


def abandon_rate_by_queue_month(fact: DataFrame) -> DataFrame:
    monthly = fact.groupBy("vq_name", month_of().alias("month")).agg(
        F.sum("abncalls").alias("abncalls"), F.sum("offered").alias("offered")
    )
    return monthly.withColumn("abandon_rate", ratio("abncalls", "offered"))


def aht_by_lob_month(fact: DataFrame) -> DataFrame:
    monthly = fact.groupBy("lob", month_of().alias("month")).agg(
        F.sum("aht_numerator").alias("aht_numerator"), F.sum("aht_denominator").alias("aht_denominator")
    )
    return monthly.withColumn("aht_seconds", ratio("aht_numerator", "aht_denominator"))


def asa_by_queue_month(fact: DataFrame) -> DataFrame:
    monthly = fact.groupBy("vq_name", month_of().alias("month")).agg(
        F.sum("answerspeed").alias("answerspeed"), F.sum("handled").alias("handled")
    )
    return monthly.withColumn("asa_seconds", ratio("answerspeed", "handled"))


def top_ranked(df: DataFrame, period: str, value: str, k: int) -> DataFrame:
    """Rows whose rank (1 + number of larger values in the period) is at most ``k``.

    Spark plans the rank filter as a group limit applied before the shuffle as
    well as after it, so each period sends at most ``k`` rows (plus ties) per
    input partition to its ranking task.
    """
    w = Window.partitionBy(period).orderBy(F.col(value).desc())
    return df.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def top_clients_by_offered_month(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest clients of each month by offered calls, ties at the cut-off kept."""
    keyed = fact.select(month_of().alias("month"), client_key("ent_client").alias("client_key"), "offered")
    monthly = (
        keyed.where(is_countable_client("client_key"))
        .groupBy("month", "client_key")
        .agg(F.sum("offered").alias("offered"))
        .where(F.col("offered").isNotNull())
    )
    return top_ranked(monthly, "month", "offered", k).select("month", "client_key", "offered", "rank")


def top_abandon_queues_by_week(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` queues with most abandoned calls in each week (Monday start)."""
    weekly = (
        fact.groupBy(week_of().alias("week_start"), "vq_name")
        .agg(F.sum("abncalls").alias("abncalls"))
        .where(F.col("abncalls") != 0)
    )
    return top_ranked(weekly, "week_start", "abncalls", k).select("week_start", "vq_name", "abncalls", "rank")


def rolling_7day_offered_by_queue(fact: DataFrame) -> DataFrame:
    """Offered calls per queue-day and over the seven calendar days ending that day."""
    daily = fact.groupBy("vq_name", "row_date").agg(F.sum("offered").alias("offered_day"))
    w = Window.partitionBy("vq_name").orderBy(day_number()).rangeBetween(-6, 0)
    return daily.withColumn("offered_7d", F.sum("offered_day").over(w))


def week_over_week_lob_change(fact: DataFrame) -> DataFrame:
    """Weekly offered calls per LOB against the week before."""
    weekly = fact.groupBy("lob", week_of().alias("week_start")).agg(F.sum("offered").alias("offered"))
    w = Window.partitionBy("lob").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_offered = F.lag("offered").over(w)
    with_prev = weekly.withColumn(
        "previous", F.when(prev_week == F.date_sub(F.col("week_start"), 7), prev_offered)
    )
    return with_prev.withColumn(
        "change_ratio", ratio(F.col("offered") - F.col("previous"), F.col("previous"))
    ).select("lob", "week_start", "offered", "previous", "change_ratio")


def lob_share_by_month(fact: DataFrame) -> DataFrame:
    """Each LOB's share of all offered calls in the month."""
    monthly = fact.groupBy(month_of().alias("month"), "lob").agg(F.sum("offered").alias("offered"))
    total = F.sum("offered").over(Window.partitionBy("month"))
    return monthly.withColumn("share", ratio(F.col("offered"), total))


def month_to_date_offered_by_lob(fact: DataFrame) -> DataFrame:
    """Running month-to-date offered calls per LOB for every day with rows."""
    daily = fact.groupBy("lob", "row_date").agg(F.sum("offered").alias("offered_day"))
    w = (
        Window.partitionBy("lob", month_of())
        .orderBy("row_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("offered_mtd", F.sum("offered_day").over(w))


def fact_day_inventory(fact: DataFrame) -> DataFrame:
    """Per fact day: rows, distinct queues and the freshness stamp."""
    return fact.groupBy("row_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("vq_name").alias("queues"),
        F.max("skilldatalastupdatedate").alias("stamp"),
    )


def unscrubbed_client_audit(fact: DataFrame) -> DataFrame:
    """Fact days still holding client names that the scrub would change."""
    def dirty(c: str) -> Column:
        return F.coalesce(scrub_client_name(c) != F.col(c), F.lit(False))

    flagged = fact.select("row_date", (dirty("ent_client") | dirty("or_ent_client")).cast("long").alias("d"))
    per_day = flagged.groupBy("row_date").agg(F.sum("d").alias("dirty_rows"), F.count(F.lit(1)).alias("total_rows"))
    return per_day.where(F.col("dirty_rows") > 0)


def daily_anomaly_queues(fact: DataFrame, lookback_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Queue-days whose offered calls sit more than ``threshold`` deviations from the trailing norm.

    The norm is the mean and population deviation over the ``lookback_days``
    calendar days before the day, missing days counting as 0. Exact integer
    sums over a range frame give both, without building a calendar.
    """
    daily = fact.groupBy("vq_name", "row_date").agg(F.coalesce(F.sum("offered"), F.lit(0)).alias("offered"))
    by_queue = Window.partitionBy("vq_name")
    trailing = by_queue.orderBy(day_number()).rangeBetween(-lookback_days, -1)
    n = float(lookback_days)
    s1 = F.coalesce(F.sum("offered").over(trailing), F.lit(0))
    s2 = F.coalesce(F.sum(F.col("offered") * F.col("offered")).over(trailing), F.lit(0))
    # Subtracted as decimals: equal daily volumes must give a deviation of exactly 0.
    exact = lambda x: x.cast("decimal(19,0)")
    spread = F.lit(lookback_days).cast("decimal(19,0)") * exact(s2) - exact(s1) * exact(s1)
    stats = daily.select(
        "vq_name",
        "row_date",
        "offered",
        F.min("row_date").over(by_queue).alias("_first"),
        (s1.cast("double") / n).alias("mean"),
        F.sqrt(F.greatest(spread.cast("double"), F.lit(0.0)) / (n * n)).alias("sd"),
    )
    eligible = stats.where(F.datediff(F.col("row_date"), F.col("_first")) >= lookback_days)
    scored = eligible.withColumn("z", (F.col("offered") - F.col("mean")) / F.col("sd"))
    return scored.where(
        (F.col("sd") > 0) & (F.abs(F.col("offered") - F.col("mean")) > F.lit(threshold) * F.col("sd"))
    ).select("vq_name", "row_date", "offered", "mean", "sd", "z")


def _smooth_series(alpha: float):
    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("row_date")
        values = pdf["offered"].to_numpy(dtype="float64")
        out = values.copy()
        for i in range(1, len(values)):
            out[i] = alpha * values[i] + (1.0 - alpha) * out[i - 1]
        pdf = pdf.assign(smoothed=out)
        return pdf[["lob", "row_date", "offered", "smoothed"]]

    return smooth


def daily_offered_series(fact: DataFrame, through=None) -> DataFrame:
    """Offered calls per LOB for every calendar day from its first day with rows to its last.

    With ``through`` (a date Column) every series runs to that day instead.
    Days without rows (or with only NULL offered) count as 0.
    """
    daily = fact.groupBy("lob", "row_date").agg(F.coalesce(F.sum("offered"), F.lit(0)).alias("offered"))
    spans = daily.groupBy("lob").agg(F.min("row_date").alias("_lo"), F.max("row_date").alias("_hi"))
    if through is not None:
        spans = spans.withColumn("_hi", through)
    calendar = spans.select(F.col("lob").alias("_lob"), F.explode(F.sequence("_lo", "_hi")).alias("_day"))
    on = calendar["_lob"].eqNullSafe(daily["lob"]) & (calendar["_day"] == daily["row_date"])
    joined = calendar.join(daily, on=on, how="left")
    return joined.select(
        F.col("_lob").alias("lob"), F.col("_day").alias("row_date"), F.coalesce(F.col("offered"), F.lit(0)).alias("offered")
    )


def smoothed_daily_offered(fact: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed daily offered calls per LOB: s = alpha x + (1 - alpha) s(previous day).

    The recursion is sequential within a LOB, so each LOB's daily series (one
    row per calendar day, bounded by the calendar, not by call volume) is
    smoothed in one vectorised pandas task.
    """
    series = daily_offered_series(fact)
    return series.groupBy("lob").applyInPandas(
        _smooth_series(alpha), schema="lob string, row_date date, offered long, smoothed double"
    )
