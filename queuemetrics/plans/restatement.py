"""Relabel the call fact by today's queue dimension, also where the mart no longer holds the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleansing import callcenter_segment, resolve_lob
from ..operators.dimension import build_lob_map
from ..operators.sizing import broadcast_if_small
from ..sources import sinks
from ..sources.storage import new_job_dir
from .refresh import summarize_day, summary_schema


def bucket_spans(lob_map: DataFrame) -> DataFrame:
    """Each queue's time cut into spans with the same valid versions; spans never overlap.

    ``lobbucket`` is the span's bucket; where its versions disagree, ``ambiguous`` is true. NULL
    counts as a bucket. Every start of a version, and every day after an end, opens a span.
    """
    versions = lob_map.select("vq_name", "lobbucket", "startdate", "enddate").where("startdate <= enddate").distinct()
    cuts = versions.select("vq_name", F.explode(F.array("startdate", F.date_add("enddate", 1))).alias("first_day")).distinct()
    following = F.lead("first_day").over(Window.partitionBy("vq_name").orderBy("first_day"))
    spans = cuts.withColumn("last_day", F.date_sub(following, 1)).where("last_day IS NOT NULL")
    inside = F.col("first_day").between(F.col("startdate"), F.col("enddate"))
    buckets = spans.join(versions, "vq_name").where(inside).groupBy("vq_name", "first_day", "last_day").agg(
        F.min("lobbucket").alias("lobbucket"), F.max("lobbucket").alias("_last"), F.count_if(F.col("lobbucket").isNull()).alias("_nulls"))
    differ = (F.col("lobbucket") != F.col("_last")) | ((F.col("_nulls") > 0) & F.col("lobbucket").isNotNull())
    return buckets.select("vq_name", "first_day", "last_day", "lobbucket", F.coalesce(differ, F.lit(False)).alias("ambiguous"))


def restated_labels(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Add ``new_lob``, ``new_segment`` and ``ambiguous`` to fact rows, never dropping or doubling one.

    Rows whose valid versions disagree keep their labels and are ambiguous.
    """
    spans = broadcast_if_small(bucket_spans(build_lob_map(dim)).withColumnRenamed("vq_name", "_queue"))
    on = (F.col("vq_name") == F.col("_queue")) & F.col("row_date").between(F.col("first_day"), F.col("last_day"))
    kept = F.coalesce("ambiguous", F.lit(False))
    return fact.join(spans, on, "left").select(
        *[fact[c] for c in fact.columns], kept.alias("ambiguous"),
        F.when(kept, F.col("lob")).otherwise(resolve_lob("lobbucket", "ent_sector")).alias("new_lob"),
        F.when(kept, F.col("callcenter_segment")).otherwise(callcenter_segment("lobbucket")).alias("new_segment"))


def restate_fact_lob(fact_table: str, dim: DataFrame, summary_table: str) -> DataFrame:
    """Rewrite ``lob`` and ``callcenter_segment`` of the fact table, and the summary of the days that change.

    Returns, per month, old and new label, how many rows and offered calls moved or stayed.
    """
    spark = dim.sparkSession
    labelled = restated_labels(spark.table(fact_table), dim)
    # The report describes the fact as it was, so it is stored before the fact changes.
    report = labelled.groupBy(
        F.trunc("row_date", "month").alias("month"), F.col("lob").alias("old_lob"), "new_lob", "ambiguous",
    ).agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("offered").alias("offered"))
    path = new_job_dir(spark, "restatement")
    report.write.parquet(path)
    changed = sinks.update_changed_days(labelled, fact_table, {"lob": F.col("new_lob"), "callcenter_segment": F.col("new_segment")})
    if changed:
        days = [day for day, _, _ in changed]
        sinks.create_day_table(spark, summary_table, summary_schema())
        sinks.replace_days(summarize_day(spark.table(fact_table).where(F.col("row_date").isin(days))), summary_table, days)
    return spark.read.schema(report.schema).parquet(path)
