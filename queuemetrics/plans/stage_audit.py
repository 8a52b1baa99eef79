"""Where a refresh loses rows and calls: the intermediate tables of a run, and counts after each step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions.call_metrics import Regime
from ..operators.enrich import assign_lob_versions, is_admitted, with_exception_expiry
from ..operators.fact import fact_row_counts
from ..operators.sizing import DEFAULT_BROADCAST_ROWS, within_rows
from ..sources.tables import in_day_range
from .refresh import stage_frames

STAGES = ("mart", "rollup", "labelled", "admitted", "offered", "fact")


def stage_tables(mart: DataFrame, dim: DataFrame, window: C.RunWindow, database: str) -> dict[str, DataFrame]:
    """Write the intermediate tables of a refresh to ``database``, in place of those of the last run.

    The tables have the names of ``stage_frames``.
    """
    spark = mart.sparkSession
    stages = stage_frames(mart, dim, window)
    for name, df in stages.items():
        df.write.format("parquet").mode("overwrite").saveAsTable(f"{database}.{name}")
    return {name: spark.table(f"{database}.{name}") for name in stages}


def _months(spark: SparkSession, window: C.RunWindow) -> DataFrame:
    """Every month of the window and every stage, also those without rows."""
    months = F.sequence(F.trunc(F.lit(window.start), "month"), F.lit(window.end), F.expr("INTERVAL 1 MONTH"))
    stages = F.array(*[F.struct(F.lit(i).alias("stage"), F.lit(name).alias("stage_name")) for i, name in enumerate(STAGES, start=1)])
    return spark.range(1).select(F.explode(months).alias("month"), stages.alias("s")).select("month", F.inline("s"))


def refresh_stage_audit(mart: DataFrame, dim: DataFrame, window: C.RunWindow, database: str) -> DataFrame:
    """Rows and handled calls per month after each step of a refresh of ``window``.

    Steps: the mart's rows, their daily rollup, the rollup once per valid line-of-business
    version, the rows of admitted queues, those with calls offered, and the fact without
    duplicates. The middle ones are counted in a single pass over the labelled rows.
    """
    spark, month = mart.sparkSession, F.trunc("row_date", "month").alias("month")
    staged, fits, regime = stage_tables(mart, dim, window, database), within_rows(dim, DEFAULT_BROADCAST_ROWS), Regime.for_window(window)

    def counts(rows: DataFrame, steps: dict, by=month, calls: str = "accepted") -> DataFrame:
        """One row per month and step, over the rows for which the step's condition holds."""
        totals = rows.groupBy(by).agg(*[
            F.struct(F.lit(STAGES.index(step) + 1).alias("stage"), F.count_if(holds).alias("n"),
                     F.sum(F.when(holds, F.col(calls))).alias("calls")).alias(step) for step, holds in steps.items()])
        return totals.select("month", F.inline(F.array(*steps)))

    labelled = assign_lob_versions(staged["daily_rollup"], staged["lob_map"], fits=fits)
    admitted = F.coalesce(is_admitted(F.lit(window.start)), F.lit(False))
    everything = F.lit(True)
    found = [
        counts(mart.where(in_day_range(window.start, window.end)), {"mart": everything}),
        counts(staged["daily_rollup"], {"rollup": everything}),
        counts(with_exception_expiry(labelled, dim, fits=fits), {
            "labelled": everything, "admitted": admitted, "offered": admitted & (regime.offered() > 0)}),
    ]
    fact = fact_row_counts(labelled, dim, regime, F.lit(window.start), window.use_original_client, [month, "handled"], fits=fits)
    found.append(counts(fact, {"fact": everything}, by="month", calls="handled"))
    union = found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])
    return _months(spark, window).join(union, ["month", "stage"], "left").select(
        "month", "stage", "stage_name", F.coalesce("n", F.lit(0)).alias("row_count"), F.coalesce("calls", F.lit(0)).alias("handled"))
