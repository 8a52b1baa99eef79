"""Named queries over a folder of call-centre tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns a lazy DataFrame. Window parameters are the
standard ones of the reporting profile below; the underlying operators take
any window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import dimension as dimops
from ..operators import partial_rollup
from ..operators.enrich import reportable_rollup_rows as _reportable
from ..operators.fact import build_call_fact as _build_call_fact
from ..operators.fact import labelled_rollup, labelled_values
from ..operators.rollup import rollup_intervals as _rollup_intervals
from ..functions.call_metrics import Regime
from ..sources import tables
from ..sources.landing import newest_day_of_files
from ..sources.storage import new_work_database
from . import data_quality, estimates, fact_reports, forecasting, lob_suggestions, mart_profiles, refresh, reruns, staffing, stage_audit
from . import rollup_views as views

# Standard reporting window: a run over the newer formulas, reporting ent_client.
REPORT_WINDOW = C.RunWindow(dt.date(2020, 1, 1), dt.date(2022, 7, 3), use_original_client=True)
# The whole span of the mart.
FULL_SPAN = (dt.date(2019, 10, 1), dt.date(2023, 3, 31))


def _mart(spark, d):
    return tables.queue_interval(spark, d)


def _dim(spark, d):
    return tables.queue_attributes(spark, d)


def _rollup(spark, d, window: C.RunWindow = REPORT_WINDOW) -> DataFrame:
    return _rollup_intervals(_mart(spark, d), window.start, window.end)


# ---------------------------------------------------------------- rollup views

def rollup_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily rollup of the standard window (25 keys, 39 measures)."""
    return _rollup(spark, tables_dir)


def rollup_of_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same rollup, merged from one stored rollup per quarter in which rows arrived."""
    table = f"{new_work_database(spark, 'rollup')}.partial_rollup"
    partial_rollup.create_partial_rollup(spark, table)
    partial_rollup.store_deliveries(_mart(spark, tables_dir), table, F.year("loaded_at") * 10 + F.quarter("loaded_at"))
    return partial_rollup.merged_rollup(spark, table, REPORT_WINDOW.start, REPORT_WINDOW.end)


def select_client_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.select_client_columns(_rollup(spark, tables_dir))


def fill_unknown_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.fill_unknown_attributes(_rollup(spark, tables_dir))


def decode_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.decode_codes(_mart(spark, tables_dir))


def function_from_queue_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.function_from_queue_names(_mart(spark, tables_dir))


def assign_lob_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollup rows of the standard window with the bucket of each valid LOB version."""
    return labelled_rollup(_mart(spark, tables_dir), _dim(spark, tables_dir), REPORT_WINDOW.start, REPORT_WINDOW.end)


def resolve_lob_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    window = REPORT_WINDOW
    return views.resolve_lob_segments(
        labelled_values(_mart(spark, tables_dir), _dim(spark, tables_dir), window.start, window.end, "ent_sector"))


def unmapped_queue_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.unmapped_queue_days(assign_lob_versions(spark, tables_dir))


def queue_name_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.queue_name_admission(_mart(spark, tables_dir), _dim(spark, tables_dir), REPORT_WINDOW.start)


def call_volume_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.call_volume_metrics(_rollup(spark, tables_dir), REPORT_WINDOW)


def handle_time_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.handle_time_metrics(_rollup(spark, tables_dir), REPORT_WINDOW)


def answer_speed_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.answer_speed_buckets(_rollup(spark, tables_dir))


def abandon_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.abandon_metrics(_rollup(spark, tables_dir))


def offered_regime_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.offered_regime_comparison(_rollup_intervals(_mart(spark, tables_dir), *FULL_SPAN))


def latest_mart_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest day anywhere in the mart, read from file statistics instead of rows."""
    newest = newest_day_of_files(spark, tables.table_path(tables_dir, tables.QUEUE_INTERVAL))
    return spark.range(1).select(F.lit(newest).cast("date").alias("skilldatalastupdatedate"))


# ------------------------------------------------------------ dimension views

def dedupe_queue_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimops.dedupe_attributes(_dim(spark, tables_dir))


def queue_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimops.queue_exceptions(_dim(spark, tables_dir), REPORT_WINDOW.start)


def classify_lob_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimops.classify_lob_legacy(dimops.dedupe_attributes(_dim(spark, tables_dir)))


def classify_lob_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimops.classify_lob_current(dimops.dedupe_attributes(_dim(spark, tables_dir)))


def build_lob_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimops.build_lob_map(_dim(spark, tables_dir))


# ------------------------------------------------------------------ the fact

def reportable_rollup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LOB-labelled rollup rows of the standard window that reach the fact."""
    dim = _dim(spark, tables_dir)
    labelled = assign_lob_versions(spark, tables_dir)
    return reportable_rollup_rows_for(labelled, dim, REPORT_WINDOW)


def reportable_rollup_rows_for(labelled: DataFrame, dim: DataFrame, window: C.RunWindow) -> DataFrame:
    return _reportable(labelled, dim, Regime.for_window(window), F.lit(window.start))


def build_call_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 62-column fact rows a refresh of the standard window writes."""
    return _build_call_fact(_mart(spark, tables_dir), _dim(spark, tables_dir), REPORT_WINDOW)


# ------------------------------------------------------------ fact reports

def _fact(spark, d):
    return tables.call_fact(spark, d)


def daily_calls_by_lob(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_reports.daily_calls_by_lob(_fact(spark, tables_dir))


def service_level_by_lob_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_reports.service_level_by_lob_day(_fact(spark, tables_dir))


def abandon_rate_by_queue_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_reports.abandon_rate_by_queue_month(_fact(spark, tables_dir))


def aht_by_lob_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_reports.aht_by_lob_month(_fact(spark, tables_dir))


def asa_by_queue_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_reports.asa_by_queue_month(_fact(spark, tables_dir))


def top_clients_by_offered_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_reports.top_clients_by_offered_month(_fact(spark, tables_dir))


def top_abandon_queues_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_reports.top_abandon_queues_by_week(_fact(spark, tables_dir))


def rolling_7day_offered_by_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_reports.rolling_7day_offered_by_queue(_fact(spark, tables_dir))


def week_over_week_lob_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_reports.week_over_week_lob_change(_fact(spark, tables_dir))


def lob_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_reports.lob_share_by_month(_fact(spark, tables_dir))


def month_to_date_offered_by_lob(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_reports.month_to_date_offered_by_lob(_fact(spark, tables_dir))


def fact_day_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_reports.fact_day_inventory(_fact(spark, tables_dir))


def unscrubbed_client_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_reports.unscrubbed_client_audit(_fact(spark, tables_dir))


def daily_anomaly_queues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_reports.daily_anomaly_queues(_fact(spark, tables_dir))


def smoothed_daily_offered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_reports.smoothed_daily_offered(_fact(spark, tables_dir))


# ------------------------------------------------------------ mart profiles

def peak_interval_by_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_profiles.peak_interval_by_queue(_mart(spark, tables_dir))


def interval_load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_profiles.interval_load_profile(_mart(spark, tables_dir))


def agents_needed_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents that each team needs per weekday and half-hour to answer 80% of calls within 20 seconds."""
    return staffing.agents_needed_by_team(_mart(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_profiles.late_arrival_profile(_mart(spark, tables_dir))


def repeated_interval_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_profiles.repeated_interval_rows(_mart(spark, tables_dir))


def fact_to_mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_profiles.fact_to_mart_reconciliation(_mart(spark, tables_dir), _fact(spark, tables_dir))


def client_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_profiles.client_name_variants(_mart(spark, tables_dir))


def queue_activity_vs_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_profiles.queue_activity_vs_dimension(_mart(spark, tables_dir), _dim(spark, tables_dir))


# ------------------------------------------------------------ data quality

def overlapping_queue_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_quality.overlapping_queue_versions(_dim(spark, tables_dir))


def dimension_validity_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_quality.dimension_validity_spans(_dim(spark, tables_dir))


def validate_queue_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the problem report to a fresh work table and returns it as written."""
    report_table = f"{new_work_database(spark, 'dimension_checks')}.queue_attributes_problems"
    data_quality.validate_queue_attributes(_dim(spark, tables_dir)).write.format("parquet").saveAsTable(report_table)
    return spark.table(report_table)


def validate_queue_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes clean and quarantined mart rows to fresh work tables; returns the quarantine report."""
    db = new_work_database(spark, "interval_checks")
    quarantine = data_quality.split_interval_rows(
        _mart(spark, tables_dir), f"{db}.queue_interval_clean", f"{db}.queue_interval_quarantine"
    )
    return data_quality.interval_problem_report(quarantine)


# ------------------------------------------------------------ refresh jobs

def refresh_summary_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the standard window of a daily summary table from the call fact; returns that window."""
    summary_table = f"{new_work_database(spark, 'summary')}.call_summary_day"
    return refresh.refresh_summary_day(_fact(spark, tables_dir), summary_table, REPORT_WINDOW.start, REPORT_WINDOW.end)


def plan_refresh_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.plan_refresh_requests(tables.refresh_requests(spark, tables_dir))


def plan_stale_day_reruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows of fact days that are missing or that interval rows reached after their last refresh."""
    return reruns.plan_stale_day_reruns(_mart(spark, tables_dir), _fact(spark, tables_dir))


def distinct_loss_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.distinct_loss_audit(_mart(spark, tables_dir), _dim(spark, tables_dir), REPORT_WINDOW)


def refresh_stage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and handled calls per month after each step of the standard refresh."""
    database = new_work_database(spark, "stages")
    return stage_audit.refresh_stage_audit(_mart(spark, tables_dir), _dim(spark, tables_dir), REPORT_WINDOW, database)


def window_split_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.window_split_difference(_mart(spark, tables_dir), _dim(spark, tables_dir), *FULL_SPAN)


def client_attribution_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offered calls that move between clients when runs report the toll-free number's client."""
    return refresh.client_attribution_shift(_mart(spark, tables_dir), _dim(spark, tables_dir), *FULL_SPAN)


# ------------------------------------------------------------ estimates and models

def approx_distinct_clients_by_lob_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_distinct_clients_by_lob_month(_fact(spark, tables_dir))


def approx_asa_median_by_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_asa_median_by_queue(_fact(spark, tables_dir))


def approx_heavy_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_heavy_clients(_mart(spark, tables_dir))


def forecast_daily_offered_by_lob(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offered calls for the 28 days after each LOB's last fact day."""
    return forecasting.forecast_daily_offered(_fact(spark, tables_dir))


def unmapped_queue_lob_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested bucket for mart queues no LOB version maps over the whole mart span."""
    mart = _mart(spark, tables_dir)
    first, last = mart.agg(F.min("row_date"), F.max("row_date")).first()
    return lob_suggestions.suggest_lob_for_unmapped_queues(mart, _dim(spark, tables_dir), first, last)
