"""Data-quality checks of the mart and the queue dimension.

Interval checks split the mart into clean rows and quarantined rows. Dimension
checks report problems per source record; they never drop a version from the
dimension. Overlaps are found with ordered window sweeps per queue, so no
check pairs up every version of a queue with every other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.dimension import dedupe_attributes
from ..schemas import MART_MEASURES

INTERVAL_PROBLEMS = ("null_date", "null_queue", "negative")
VERSION_ATTRIBUTES = ("level_1", "level_2", "level_3", "level_4", "included_in_executive_reporting")


def _problems(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names of failed checks (empty when the row passes)."""
    return F.filter(
        F.array(*[F.when(failed, F.lit(name)) for name, failed in checks]), lambda p: p.isNotNull()
    )


def interval_checks() -> list[tuple[str, Column]]:
    any_negative = F.lit(False)
    for m in MART_MEASURES:
        any_negative = any_negative | F.coalesce(F.col(m) < 0, F.lit(False))
    return [
        ("null_date", F.col("row_date").isNull()),
        ("null_queue", F.col("vq_name").isNull()),
        ("negative", any_negative),
    ]


def flag_interval_rows(mart: DataFrame) -> DataFrame:
    """The mart with an array column ``problems`` of failed checks per row."""
    return mart.withColumn("problems", _problems(interval_checks()))


def clean_interval_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size("problems") == 0).drop("problems")


def quarantined_interval_rows(flagged: DataFrame) -> DataFrame:
    """One row per mart row and failed check, every column kept plus ``problem``."""
    failing = flagged.where(F.size("problems") > 0)
    return failing.withColumn("problem", F.explode("problems")).drop("problems")


def split_interval_rows(mart: DataFrame, clean_table: str, quarantine_table: str) -> DataFrame:
    """Write passing mart rows to ``clean_table`` and failing ones to ``quarantine_table``.

    Returns the quarantine table as written.
    """
    flagged = flag_interval_rows(mart)
    clean_interval_rows(flagged).write.format("parquet").saveAsTable(clean_table)
    quarantined_interval_rows(flagged).write.format("parquet").saveAsTable(quarantine_table)
    return mart.sparkSession.table(quarantine_table)


def interval_problem_report(quarantine: DataFrame) -> DataFrame:
    return quarantine.select("row_date", "interval_start", "vq_name", "loaded_at", "problem")


def well_ordered_versions(dim: DataFrame) -> DataFrame:
    return dim.where(
        F.col("row_effective_dt").isNotNull()
        & F.col("row_expiration_dt").isNotNull()
        & (F.col("row_effective_dt") <= F.col("row_expiration_dt"))
    )


def _sweep(df: DataFrame, key: str = "vq_name") -> DataFrame:
    """Add, per row, the greatest end among rows ordered before it and the next row's start."""
    ordered = Window.partitionBy(key).orderBy("row_effective_dt", "row_expiration_dt", "_vid")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    return df.select(
        "*",
        F.max("row_expiration_dt").over(before).alias("_prev_end"),
        F.lead("row_effective_dt").over(ordered).alias("_next_start"),
    )


def overlapping_queue_versions(dim: DataFrame) -> DataFrame:
    """Queues whose distinct versions overlap in time: how many versions, and the first shared day.

    Sorted by start, a version overlaps an earlier one when the greatest end
    before it reaches its start, and a later one when the next start falls
    within it. The first day two versions share is the earliest start of a
    version that overlaps an earlier one.
    """
    versions = well_ordered_versions(dedupe_attributes(dim)).withColumn(
        "_vid", F.xxhash64(*[F.col(c) for c in dedupe_attributes(dim).columns])
    )
    swept = _sweep(versions)
    hits_earlier = F.coalesce(F.col("_prev_end") >= F.col("row_effective_dt"), F.lit(False))
    hits_later = F.coalesce(F.col("_next_start") <= F.col("row_expiration_dt"), F.lit(False))
    flagged = swept.select(
        "vq_name",
        (hits_earlier | hits_later).alias("_overlaps"),
        F.when(hits_earlier, F.col("row_effective_dt")).alias("_shared_from"),
    )
    per_queue = flagged.groupBy("vq_name").agg(
        F.count(F.when(F.col("_overlaps"), 1)).alias("versions"),
        F.min("_shared_from").alias("first_overlap_day"),
    )
    return per_queue.where(F.col("versions") > 0)


def dimension_validity_spans(dim: DataFrame) -> DataFrame:
    """Continuous validity spans per queue: versions that overlap or touch merge into one span."""
    versions = well_ordered_versions(dedupe_attributes(dim))
    versions = versions.withColumn("_vid", F.xxhash64(*[F.col(c) for c in versions.columns]))
    ordered = Window.partitionBy("vq_name").orderBy("row_effective_dt", "row_expiration_dt", "_vid")
    prev_end = F.max("row_expiration_dt").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts_span = F.coalesce(F.col("row_effective_dt") > F.date_add(prev_end, 1), F.lit(True))
    marked = versions.withColumn("_new", starts_span.cast("int"))
    numbered = marked.withColumn(
        "_span", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("vq_name", "_span").agg(
        F.min("row_effective_dt").alias("span_start"),
        F.max("row_expiration_dt").alias("span_end"),
        F.count(F.lit(1)).alias("versions"),
    ).drop("_span")


def _conflicting_source_records(dim: DataFrame) -> DataFrame:
    """Source keys of well-ordered records that share a day with a record of different attributes.

    Copies collapse first: records are reduced to distinct versions, and each
    attribute class's versions are merged into disjoint spans. A version
    conflicts when it meets a span of another class of the same queue, found by
    a semi-join that emits each version at most once.
    """
    records = well_ordered_versions(dim).withColumn("_class", F.struct(*[F.col(c) for c in VERSION_ATTRIBUTES]))
    versions = records.select("vq_name", "_class", "row_effective_dt", "row_expiration_dt").distinct()
    by_class = Window.partitionBy("vq_name", "_class").orderBy("row_effective_dt", "row_expiration_dt")
    prev_end = F.max("row_expiration_dt").over(by_class.rowsBetween(Window.unboundedPreceding, -1))
    spans = (
        versions.withColumn("_new", F.coalesce(F.col("row_effective_dt") > prev_end, F.lit(True)).cast("int"))
        .withColumn("_span", F.sum("_new").over(by_class.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("vq_name", "_class", "_span")
        .agg(F.min("row_effective_dt").alias("_s"), F.max("row_expiration_dt").alias("_e"))
        .select(F.col("vq_name").alias("_q"), F.col("_class").alias("_c"), "_s", "_e")
    )
    meets_other_class = (
        (versions["vq_name"] == spans["_q"])
        & ~versions["_class"].eqNullSafe(spans["_c"])
        & (versions["row_effective_dt"] <= spans["_e"])
        & (versions["row_expiration_dt"] >= spans["_s"])
    )
    conflicting = versions.join(spans, meets_other_class, "left_semi")
    return records.join(
        conflicting, ["vq_name", "_class", "row_effective_dt", "row_expiration_dt"], "left_semi"
    ).select("source_sk")


def validate_queue_attributes(dim: DataFrame) -> DataFrame:
    """One row per source record and problem: null dates, reversed dates, NULL flag, overlap."""
    basic = dim.select(
        "source_sk",
        F.explode(
            _problems(
                [
                    ("null_effective", F.col("row_effective_dt").isNull()),
                    ("null_expiry", F.col("row_expiration_dt").isNull()),
                    ("reversed", F.coalesce(F.col("row_effective_dt") > F.col("row_expiration_dt"), F.lit(False))),
                    ("null_flag", F.col("included_in_executive_reporting").isNull()),
                ]
            )
        ).alias("problem"),
    )
    overlaps = _conflicting_source_records(dim).select("source_sk", F.lit("overlap").alias("problem"))
    return basic.unionByName(overlaps)
