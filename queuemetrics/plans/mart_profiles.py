"""Profiles of the interval mart: load shape, lateness, repeats and reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleansing import client_key, is_countable_client
from ..operators.fingerprint import FINGERPRINT, row_fingerprint
from ..operators.sizing import broadcast_if_small


def half_hour_slot(ts: str = "interval_start") -> Column:
    """Half-hour slot of the day, 0 to 47."""
    return (F.hour(F.col(ts)) * 2 + F.when(F.minute(F.col(ts)) >= 30, 1).otherwise(0)).cast("int")


def iso_weekday(day: str = "row_date") -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(F.col(day)) + 1).cast("int")


def peak_interval_by_queue(mart: DataFrame) -> DataFrame:
    """Each queue's busiest half-hour slot by calls entered over the whole mart."""
    slots = (
        mart.where(F.col("vq_name").isNotNull())
        .groupBy("vq_name", half_hour_slot().alias("slot"))
        .agg(F.sum("entered").alias("entered"))
    )
    by_queue = Window.partitionBy("vq_name")
    ranked = slots.select(
        "vq_name",
        "slot",
        "entered",
        F.sum("entered").over(by_queue).alias("total_entered"),
        F.row_number().over(by_queue.orderBy(F.col("entered").desc_nulls_last(), F.col("slot").asc())).alias("_rn"),
    )
    return ranked.where((F.col("_rn") == 1) & F.col("total_entered").isNotNull()).select(
        "vq_name", F.col("slot").alias("peak_slot"), F.col("entered").alias("peak_entered"), "total_entered"
    )


def interval_load_profile(mart: DataFrame) -> DataFrame:
    """Average calls entered per weekday and half-hour slot, over the days of that weekday."""
    dated = mart.where(F.col("row_date").isNotNull())
    load = dated.groupBy(iso_weekday().alias("weekday"), half_hour_slot().alias("slot")).agg(
        F.sum("entered").alias("entered")
    )
    days = dated.select("row_date").distinct().groupBy(iso_weekday().alias("weekday")).agg(
        F.count(F.lit(1)).alias("days")
    )
    # At most seven rows, one per weekday.
    profile = load.join(F.broadcast(days), "weekday")
    return profile.select(
        "weekday", "slot", "entered", "days", (F.col("entered").cast("double") / F.col("days")).alias("avg_entered")
    )


def late_arrival_profile(mart: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per day: rows, rows loaded more than ``late_after_hours`` after their interval, worst delay, last load."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("interval_start"), F.col("loaded_at"))
    return (
        mart.where(F.col("row_date").isNotNull())
        .groupBy("row_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(delay_us > F.lit(late_after_hours * 3_600_000_000), 1)).alias("late_rows"),
            (F.max(delay_us).cast("double") / 3_600_000_000.0).alias("max_delay_hours"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def repeated_interval_rows(mart: DataFrame) -> DataFrame:
    """Rows the load delivered more than once (all columns equal, NULLs equal), with their count.

    Rows are counted by fingerprint, so only that and the reported columns are shuffled.
    """
    reported = ("row_date", "interval_start", "vq_name", "loaded_at")
    marked = mart.withColumns(row_fingerprint([F.col(c) for c in mart.columns])).select(*reported, *FINGERPRINT)
    return marked.groupBy(*marked.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select(*reported, "copies")


def fact_to_mart_reconciliation(mart: DataFrame, fact: DataFrame) -> DataFrame:
    """Per day: calls accepted in the mart against calls handled in the fact."""
    mart_daily = mart.where(F.col("row_date").isNotNull()).groupBy("row_date").agg(F.sum("accepted").alias("mart_accepted"))
    fact_daily = fact.where(F.col("row_date").isNotNull()).groupBy("row_date").agg(F.sum("handled").alias("fact_handled"))
    joined = mart_daily.join(fact_daily, "row_date", "full_outer")
    return joined.select(
        "row_date", "mart_accepted", "fact_handled", (F.col("mart_accepted") - F.col("fact_handled")).alias("difference")
    )


def client_name_variants(mart: DataFrame) -> DataFrame:
    """Client spellings grouped by their normalised key (scrubbed, trimmed, lower-cased).

    One scan: each row emits its two (key, spelling) pairs, weighted so the row
    counts once per key even when both client columns map to it. Grouping by
    (key, spelling) and then by key yields distinct spellings and rows, and both
    aggregations combine partially before their shuffles, so a client holding a
    large share of the rows costs one partial row per task.
    """
    first_key, second_key = client_key("ent_client"), client_key("cagtfn_ent_client")
    second_counts = ~(F.col("ent_client").isNotNull() & (second_key == first_key))
    pairs = F.array(
        F.struct(first_key.alias("client_key"), F.col("ent_client").alias("raw"), F.lit(1).alias("w")),
        F.struct(second_key.alias("client_key"), F.col("cagtfn_ent_client").alias("raw"),
                 F.coalesce(second_counts, F.lit(True)).cast("int").alias("w")),
    )
    exploded = mart.select(F.explode(pairs).alias("p")).select("p.*")
    kept = exploded.where(F.col("raw").isNotNull() & is_countable_client("client_key"))
    per_spelling = kept.groupBy("client_key", "raw").agg(F.sum("w").alias("rows"))
    return per_spelling.groupBy("client_key").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("rows").cast("long").alias("interval_rows")
    )


def queue_activity_vs_dimension(mart: DataFrame, dim: DataFrame) -> DataFrame:
    """Days each mart queue carried calls against the validity of its dimension rows."""
    named = mart.where(F.col("vq_name").isNotNull())
    span = named.groupBy("vq_name").agg(F.min("row_date").alias("first_day"), F.max("row_date").alias("last_day"))
    dim_rows = dim.groupBy("vq_name").agg(F.count(F.lit(1)).alias("dim_rows"))
    days = named.where(F.col("row_date").isNotNull()).select("vq_name", "row_date").distinct()
    validity = broadcast_if_small(
        dim.where(F.col("row_effective_dt").isNotNull() & F.col("row_expiration_dt").isNotNull()).select(
            F.col("vq_name").alias("_dim_vq_name"), "row_effective_dt", "row_expiration_dt"
        )
    )
    covered = (days["vq_name"] == validity["_dim_vq_name"]) & days["row_date"].between(
        validity["row_effective_dt"], validity["row_expiration_dt"]
    )
    uncovered = days.join(validity, covered, "left_anti").groupBy("vq_name").agg(
        F.count(F.lit(1)).alias("uncovered_days")
    )
    return (
        span.join(broadcast_if_small(dim_rows), "vq_name", "left")
        .join(uncovered, "vq_name", "left")
        .select(
            "vq_name",
            "first_day",
            "last_day",
            F.coalesce("dim_rows", F.lit(0)).cast("long").alias("dim_rows"),
            F.coalesce("uncovered_days", F.lit(0)).cast("long").alias("uncovered_days"),
        )
    )
