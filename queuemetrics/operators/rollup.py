"""Daily rollup of the interval mart and the mart freshness stamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import ROLLUP_KEYS, ROLLUP_MEASURES
from ..sources.tables import scan_interval_range

# How the measures of a rollup are aggregated, and how two rollups of the same key are merged.
MERGES = {"sum": F.sum, "max": F.max}


def rollup_measures() -> list[Column]:
    return [MERGES[agg](F.col(src)).alias(out) for out, src, agg in ROLLUP_MEASURES]


def rollup_intervals(mart: DataFrame, start, end) -> DataFrame:
    """Roll mart intervals in ``[start, end]`` up to one row per day and attribute combination.

    A plain group-by on all 25 keys (hidden keys included), with 37 sums and 2
    maxima. Spark aggregates partially before the shuffle, so a hot queue costs
    one row per key combination and input partition, not one per interval.
    """
    return (
        scan_interval_range(mart, start, end)
        .groupBy(*ROLLUP_KEYS)
        .agg(*rollup_measures())
    )


def latest_mart_date(mart: DataFrame) -> DataFrame:
    """One row: the newest non-NULL ``row_date`` anywhere in the mart."""
    return mart.agg(F.max("row_date").alias("skilldatalastupdatedate"))


def freshness_stamp(mart: DataFrame) -> Column:
    """The newest mart day as a scalar subquery, evaluated once per query."""
    return mart.agg(F.max("row_date")).scalar()
