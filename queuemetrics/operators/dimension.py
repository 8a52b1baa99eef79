"""Queue dimension operators: de-duplication, exceptions and the LOB map.

The dimension is small and grows slowly, so these plans are cheap; the map
they produce is joined to the large daily rollup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions.cleansing import name_matches_any
from ..functions.lob_rules import current_bucket, legacy_bucket
from ..schemas import DIMENSION_COLUMNS, LOB_MAP_COLUMNS


def dedupe_attributes(dim: DataFrame) -> DataFrame:
    """One row per distinct dimension version; copies differing only in source keys merge."""
    return dim.select(*DIMENSION_COLUMNS).distinct()


def _exception_candidates(dim: DataFrame) -> DataFrame:
    return dim.where(
        F.col("vq_name").ilike(f"%{C.EXCEPTION_NAME_PATTERN}%")
        & F.col("level_1").ilike(f"%{C.EXCEPTION_LEVEL1_PATTERN}%")
    )


def queue_exceptions(dim: DataFrame, start) -> DataFrame:
    """Transfer queues exempt from the transfer-queue exclusion for a run starting on ``start``.

    Reads the raw dimension: copies and every version are kept, and the
    effective date and reporting flag are ignored.
    """
    return (
        _exception_candidates(dim)
        .where(F.col("row_expiration_dt") >= F.lit(start))
        .select(F.col("vq_name").alias("vq_name_exception"))
    )


def exception_expiry(dim: DataFrame) -> DataFrame:
    """Latest expiry per exempt-able queue name.

    A queue is exempt for a run starting on ``s`` exactly when its latest
    expiry is on or after ``s``, so this one small table serves every run
    start, including a different start per row.
    """
    return (
        _exception_candidates(dim)
        .where(F.col("row_expiration_dt").isNotNull())
        .groupBy("vq_name")
        .agg(F.max("row_expiration_dt").alias("exception_until"))
    )


def _eligible(dedup: DataFrame, era: Column, level1_values) -> DataFrame:
    return dedup.where(
        era
        & F.lower(F.col("level_1")).isin(*level1_values)
        & ~F.col("vq_name").ilike(f"%{C.ASSIST_NAME_PATTERN}%")
        & (F.col("included_in_executive_reporting") == F.lit(1))
    )


def eligible_legacy_queues(dedup: DataFrame, switch: dt.date = C.LOB_RULES_SWITCH) -> DataFrame:
    """Versions effective before the rules switch that the older rules classify."""
    return _eligible(dedup, F.col("row_effective_dt") < F.lit(switch), C.LEGACY_LEVEL1)


def eligible_current_queues(dedup: DataFrame, switch: dt.date = C.LOB_RULES_SWITCH) -> DataFrame:
    """Versions effective on or after the rules switch that the current rules classify."""
    return _eligible(dedup, F.col("row_effective_dt") >= F.lit(switch), C.CURRENT_LEVEL1)


def _to_map_rows(df: DataFrame, bucket: Column) -> DataFrame:
    return df.select(
        "vq_name",
        F.col("level_1").alias("business_org_name"),
        bucket.alias("lobbucket"),
        "level_2",
        "level_3",
        F.col("row_effective_dt").alias("startdate"),
        F.col("row_expiration_dt").alias("enddate"),
    )


def classify_lob_legacy(dedup: DataFrame) -> DataFrame:
    """LOB buckets of versions under the older rules (one row per eligible version)."""
    return _to_map_rows(eligible_legacy_queues(dedup), legacy_bucket())


def classify_lob_current(dedup: DataFrame) -> DataFrame:
    """LOB buckets of versions under the nine current rules."""
    return _to_map_rows(eligible_current_queues(dedup), current_bucket())


def build_lob_map(dim: DataFrame) -> DataFrame:
    """Map from queue versions to LOB buckets: both eras together, duplicates removed."""
    dedup = dedupe_attributes(dim)
    return (
        classify_lob_legacy(dedup)
        .unionByName(classify_lob_current(dedup))
        .distinct()
        .select(*LOB_MAP_COLUMNS)
    )


def passes_name_exclusion(name: str = "vq_name") -> Column:
    """True when the queue name contains neither excluded pattern (ignoring case)."""
    return ~name_matches_any(name, C.EXCLUDED_NAME_PATTERNS)
