"""Build the 62-column call fact from reportable rollup rows."""

from __future__ import annotations

from typing import Optional, Sequence, Union

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions.call_metrics import Regime, abandon_measures, answer_buckets
from ..functions.cleansing import (
    callcenter_segment,
    decode_constituent,
    decode_subfunction,
    fill_unassigned,
    fill_unknown,
    function_from_queue_name,
    resolve_lob,
    scrub_client_name,
)
from ..schemas import FACT_CASE_INSENSITIVE, FACT_COLUMNS, FACT_COPIES, FACT_DECIDING, FACT_PLACEHOLDERS
from ..sources.tables import scan_interval_range
from .dimension import build_lob_map
from .enrich import assign_lob_versions, reportable_rollup_rows
from .fingerprint import FINGERPRINT, row_fingerprint
from .rollup import freshness_stamp, rollup_intervals
from .sizing import DEFAULT_BROADCAST_ROWS, within_rows

UNKNOWN_FILLED = ("ent_consortium", "ent_function", "ent_language", "ent_programcd",
                  "orx_cagaccount", "orx_cagcarrier", "orx_caggroup")


def select_client(use_original_client: Union[bool, Column]) -> Column:
    """The reported client: ``ent_client`` or ``cagtfn_ent_client`` by the run's flag, '-' as 'unassigned'."""
    if isinstance(use_original_client, bool):
        chosen = F.col("ent_client") if use_original_client else F.col("cagtfn_ent_client")
    else:
        chosen = F.when(use_original_client, F.col("ent_client")).otherwise(F.col("cagtfn_ent_client"))
    return fill_unassigned(chosen)


def fact_columns(regime: Regime, use_original_client: Union[bool, Column], stamp: Column) -> dict[str, Column]:
    """Every fact column as an expression over rollup columns (never over output aliases)."""
    cols: dict[str, Column] = {
        "metrictype": F.lit(C.METRIC_TYPE),
        "row_date": F.col("row_date"),
        "lob": resolve_lob("lobbucket", "ent_sector"),
        "vq_name": F.col("vq_name"),
        "ent_client": select_client(use_original_client),
        "or_ent_client": fill_unassigned("ent_client"),
        "cagtfn_ent_client": fill_unassigned("cagtfn_ent_client"),
        "ent_contactconstituenttype": decode_constituent("ent_contactconstituenttype"),
        "ent_subfunction": decode_subfunction("ent_subfunction"),
        "ent_marketsegment": fill_unknown("cagtfn_ent_marketsegment"),
        "skilldatalastupdatedate": stamp.cast("date"),
        "ent_sector": F.col("ent_sector"),
        "ent_function_vq": function_from_queue_name("vq_name", "ent_function"),
        "callcenter_segment": callcenter_segment("lobbucket"),
    }
    cols.update({c: fill_unknown(c) for c in UNKNOWN_FILLED})
    cols.update(regime.call_volume())
    cols.update(regime.handle_times())
    cols.update(answer_buckets())
    cols.update(abandon_measures())
    return cols


def conform_fact(
    rows: DataFrame, regime: Regime, use_original_client: Union[bool, Column], stamp: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Project reportable rollup rows onto the 62 fact columns, in table order, plus ``carry`` columns."""
    cols = fact_columns(regime, use_original_client, stamp)
    return rows.select(*[cols[name].alias(name) for name in FACT_COLUMNS], *carry)


def _equality(columns: Sequence[str], ignore_case: Sequence[str]) -> dict[str, Column]:
    """Fingerprint of the rows' values, the case of ``ignore_case`` columns left out."""
    return row_fingerprint([F.lower(c) if c in ignore_case else F.col(c) for c in columns])


def distinct_fact_rows(fact: DataFrame, ignore_case: Sequence[str] = FACT_CASE_INSENSITIVE) -> DataFrame:
    """Remove duplicate fact rows, comparing ``ignore_case`` columns case-insensitively.

    Rows equal up to the case of those columns collapse into one, which keeps
    the smallest spelling tuple so reruns are repeatable. NULLs compare equal.
    Rows are dealt out and sorted by a fingerprint, not by their many columns.
    Written as "first row per group" over a window, which Spark limits to one
    row per group within each task before the shuffle.
    """
    group = Window.partitionBy(*FINGERPRINT).orderBy(*[F.col(c).asc_nulls_first() for c in ignore_case])
    marked = fact.withColumns(_equality(fact.columns, ignore_case))
    return marked.withColumn("_pick", F.row_number().over(group)).where(F.col("_pick") == 1).select(*fact.columns)


def complete_fact(deciding: DataFrame, stamp: Column, carry: Sequence[str] = ()) -> DataFrame:
    """Add the constants and copies to rows that hold the columns ``FACT_DECIDING``."""
    fixed = {"metrictype": F.lit(C.METRIC_TYPE), "skilldatalastupdatedate": stamp.cast("date")}
    fixed.update({c: F.lit(None).cast("long") for c in FACT_PLACEHOLDERS})
    fixed.update({c: F.col(source) for c, source in FACT_COPIES.items()})
    return deciding.select(*[fixed[c].alias(c) if c in fixed else c for c in FACT_COLUMNS], *carry)


def scrub_fact_clients(fact: DataFrame) -> DataFrame:
    """Scrub ``ent_client`` and ``or_ent_client`` (not ``cagtfn_ent_client``).

    Runs after the de-duplication, so rows that become equal here stay as
    separate rows and a ``' -'`` client ends as ``'-'``, not ``'unassigned'``.
    """
    return fact.withColumns({c: scrub_client_name(c) for c in ("ent_client", "or_ent_client")})


def fact_from_labelled(
    labelled: DataFrame,
    dim: DataFrame,
    regime: Regime,
    run_start: Column,
    use_original_client: Union[bool, Column],
    stamp: Column,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    fits: Optional[bool] = None,
) -> DataFrame:
    """Admission, offered filter, projection, case-insensitive distinct and scrub."""
    rows = reportable_rollup_rows(labelled, dim, regime, run_start, broadcast_rows, fits)
    deciding = conform_fact(rows, regime, use_original_client, stamp).select(*FACT_DECIDING)
    return scrub_fact_clients(complete_fact(distinct_fact_rows(deciding), stamp))


def fact_row_counts(
    labelled: DataFrame,
    dim: DataFrame,
    regime: Regime,
    run_start: Column,
    use_original_client: Union[bool, Column],
    report: Sequence[Union[str, Column]],
    run: Sequence[str] = (),
    fits: Optional[bool] = None,
) -> DataFrame:
    """One row per fact row, with only the columns of ``report`` and the reportable rows it merges (``copies``).

    For audits that ask how many rows the de-duplication leaves, not what is in them:
    fingerprints and the reported columns are exchanged, never whole rows. ``run`` columns
    keep the rows of different runs apart. Reported columns may not depend on the case of a name.
    """
    rows = reportable_rollup_rows(labelled, dim, regime, run_start, fits=fits)
    deciding = conform_fact(rows, regime, use_original_client, F.lit(None), run).select(*FACT_DECIDING, *run)
    marked = deciding.withColumns(_equality(deciding.columns, FACT_CASE_INSENSITIVE))
    kept = marked.select(*FINGERPRINT, *report, *run)
    counted = kept.groupBy(*kept.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.drop(*FINGERPRINT)


def labelled_rollup(
    mart: DataFrame, dim: DataFrame, start, end, broadcast_rows: int = DEFAULT_BROADCAST_ROWS, fits: Optional[bool] = None,
    rollup: Optional[DataFrame] = None,
) -> DataFrame:
    """The daily rollup of ``[start, end]`` with the LOB bucket of every valid version.

    ``rollup`` gives the rollup of these days if it exists already.
    """
    return assign_lob_versions(
        rollup_intervals(mart, start, end) if rollup is None else rollup, build_lob_map(dim), broadcast_rows, bounded_by=dim, fits=fits, days=(start, end)
    )


def labelled_values(mart: DataFrame, dim: DataFrame, start, end, *columns: str) -> DataFrame:
    """The distinct days, queues and ``columns`` of mart rows in ``[start, end]``, with the bucket of every valid version.

    For questions about which labels occur: a rollup and its measures are not needed for them.
    """
    values = scan_interval_range(mart, start, end).select("row_date", "vq_name", *columns).distinct()
    return assign_lob_versions(values, build_lob_map(dim), bounded_by=dim, days=(start, end))


def build_call_fact(
    mart: DataFrame,
    dim: DataFrame,
    window: C.RunWindow,
    stamp: Optional[Column] = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    rollup: Optional[DataFrame] = None,
) -> DataFrame:
    """The call fact rows a refresh of ``window`` writes.

    ``mart`` is the whole interval mart: the freshness stamp is its newest day
    anywhere, not only inside the window. Pass ``stamp`` to skip that lookup, and
    ``rollup`` to start from a stored rollup of the window.
    """
    stamp = freshness_stamp(mart) if stamp is None else stamp
    fits = within_rows(dim, broadcast_rows)
    labelled = labelled_rollup(mart, dim, window.start, window.end, broadcast_rows, fits, rollup)
    return fact_from_labelled(
        labelled, dim, Regime.for_window(window), F.lit(window.start), window.use_original_client, stamp,
        broadcast_rows, fits=fits,
    )


def build_call_fact_by_month(
    mart: DataFrame,
    dim: DataFrame,
    start,
    end,
    use_original_client: Union[bool, Column] = True,
    stamp: Optional[Column] = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    first_run_start=None,
) -> DataFrame:
    """The fact that month-by-month refreshes of ``[start, end]`` would write, in one plan.

    Each row takes the regime and exception list of a run starting on the first
    day of its month; the first run starts at ``first_run_start`` (default
    ``start``). Runs never share a day, so one de-duplication over all of them
    equals one per run.
    """
    stamp = freshness_stamp(mart) if stamp is None else stamp
    floor = start if first_run_start is None else first_run_start
    run_start = F.greatest(F.trunc(F.col("row_date"), "month"), F.lit(floor))
    fits = within_rows(dim, broadcast_rows)
    labelled = labelled_rollup(mart, dim, start, end, broadcast_rows, fits)
    return fact_from_labelled(
        labelled, dim, Regime.for_run_start(run_start), run_start, use_original_client, stamp, broadcast_rows,
        fits=fits,
    )

