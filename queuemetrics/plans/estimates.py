"""Approximate answers with stated error bounds.

All three are mergeable aggregates: each task summarises its rows, and only
the summaries are shuffled, so a client or queue holding a large share of the
rows costs one small summary per task rather than one task with all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleansing import client_key, is_countable_client
from .fact_reports import month_of

# HyperLogLog++ relative standard deviation; 1% keeps a 5% bound at five deviations.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most n / accuracy (exact below that many rows).
PERCENTILE_ACCURACY = 10_000


def approx_distinct_clients_by_lob_month(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct clients (normalised names) per LOB and month; 0 when none is countable."""
    key = client_key("ent_client")
    countable = F.when(is_countable_client(key), key)
    return fact.groupBy("lob", month_of().alias("month")).agg(
        F.approx_count_distinct(countable, rsd).cast("double").alias("clients_estimate")
    )


def approx_asa_median_by_queue(fact: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median per-row speed of answer (answerspeed / handled) per queue, from a percentile sketch."""
    rows = fact.where((F.col("handled") > 0) & F.col("answerspeed").isNotNull()).select(
        "vq_name", (F.col("answerspeed").cast("double") / F.col("handled").cast("double")).alias("v")
    )
    return rows.groupBy("vq_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", 0.5, accuracy).alias("asa_median"),
    )


def approx_heavy_clients(mart: DataFrame, share: float = 0.01) -> DataFrame:
    """Clients carrying at least ``share`` of all mart rows, with their row counts.

    Counts come from a partially aggregated group-by, so they are exact; the
    total row count is a scalar subquery over the same scan.
    """
    total = mart.select(F.count(F.lit(1))).scalar()
    keyed = mart.select(client_key("ent_client").alias("client_key")).where(is_countable_client("client_key"))
    counts = keyed.groupBy("client_key").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= F.lit(share) * total).select(
        "client_key", F.col("rows").cast("double").alias("rows_estimate")
    )
