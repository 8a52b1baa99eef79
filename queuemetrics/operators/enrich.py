"""Label rollup rows with their LOB bucket and decide which rows are reported."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.call_metrics import Regime
from .dimension import exception_expiry, passes_name_exclusion, queue_exceptions
from .sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small, within_rows


def assign_lob_versions(
    rollup: DataFrame,
    lob_map: DataFrame,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bounded_by: Optional[DataFrame] = None,
    fits: Optional[bool] = None,
    days: Optional[tuple] = None,
) -> DataFrame:
    """Left join each rollup row to every LOB-map version valid on its day.

    Equality on the queue name plus an inclusive range test on ``row_date``.
    Unmatched rows keep a NULL ``lobbucket``; overlapping versions fan out (one
    output row per matching version), so this is not an as-of join. The map is
    broadcast when its size allows. A larger one is spread over the months that its
    versions cover within ``days`` (first and last), so that the rows of a hot queue
    are dealt out by month instead of meeting in one task.
    """
    versions = lob_map.select(
        F.col("vq_name").alias("_map_vq_name"), "lobbucket", F.col("startdate").alias("_map_start"), F.col("enddate").alias("_map_end"))
    on = (F.col("vq_name") == F.col("_map_vq_name")) & F.col("row_date").between(F.col("_map_start"), F.col("_map_end"))
    if fits is None:
        fits = within_rows(lob_map if bounded_by is None else bounded_by, broadcast_rows)
    if fits:
        versions = F.broadcast(versions)
    elif days:
        first, last = F.greatest("_map_start", F.lit(days[0])), F.least("_map_end", F.lit(days[1]))
        months = F.sequence(F.trunc(first, "month"), last, F.expr("INTERVAL 1 MONTH"))
        covered = (F.col("_map_start") <= F.col("_map_end")) & (first <= last)
        versions = versions.where(covered).withColumn("_map_month", F.explode(months))
        on = on & (F.trunc("row_date", "month") == F.col("_map_month"))
    return rollup.join(versions, on, "left").drop("_map_vq_name", "_map_start", "_map_end", "_map_month")


def with_exception_expiry(
    rows: DataFrame, dim: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS, fits: Optional[bool] = None
) -> DataFrame:
    """Add ``exception_until``, the day up to which the row's queue is exempt from the name exclusion.

    The exception table has one row per queue name, so the join never multiplies rows.
    """
    exempt_until = broadcast_if_small(
        exception_expiry(dim).select(F.col("vq_name").alias("_exc_vq_name"), "exception_until"),
        broadcast_rows,
        bounded_by=dim,
        fits=fits,
    )
    return rows.join(exempt_until, F.col("vq_name") == F.col("_exc_vq_name"), "left").drop("_exc_vq_name")


def is_admitted(run_start: Column) -> Column:
    """True when the queue passes the transfer/shared-IVR exclusion or is exempt on ``run_start``."""
    return passes_name_exclusion() | F.coalesce(F.col("exception_until") >= run_start, F.lit(False))


def admit_queues(
    rows: DataFrame,
    dim: DataFrame,
    run_start: Column,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    fits: Optional[bool] = None,
) -> DataFrame:
    """Keep rows whose queue passes the transfer/shared-IVR exclusion or is exempt.

    A queue is exempt when an exception version of it expires on or after the
    run start. ``run_start`` may differ per row.
    """
    return with_exception_expiry(rows, dim, broadcast_rows, fits).where(is_admitted(run_start)).drop("exception_until")


def keep_offered(rows: DataFrame, regime: Regime) -> DataFrame:
    """Keep rows whose offered count under the run's formula is above 0 (NULL is dropped)."""
    return rows.where(regime.offered() > F.lit(0))


def reportable_rollup_rows(
    labelled: DataFrame,
    dim: DataFrame,
    regime: Regime,
    run_start: Column,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    fits: Optional[bool] = None,
) -> DataFrame:
    """LOB-labelled rollup rows that reach the fact: admitted queues with calls offered."""
    return keep_offered(admit_queues(labelled, dim, run_start, broadcast_rows, fits), regime)


def queue_admission(names: DataFrame, dim: DataFrame, start) -> DataFrame:
    """Per distinct queue name: does it pass the exclusion, is it exempt, is it admitted."""
    exceptions = queue_exceptions(dim, start).distinct()
    flagged = names.join(
        broadcast_if_small(exceptions.select(F.col("vq_name_exception"), F.lit(True).alias("_exempt"))),
        F.col("vq_name") == F.col("vq_name_exception"),
        "left",
    )
    passes = passes_name_exclusion()
    exempt = F.coalesce(F.col("_exempt"), F.lit(False))
    return flagged.select(
        "vq_name",
        passes.alias("passes_pattern"),
        exempt.alias("exempt"),
        F.coalesce(passes | exempt, F.lit(False)).alias("admitted"),
    )
