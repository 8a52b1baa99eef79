"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from queuemetrics.plans import catalog


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_prunes_filters_and_broadcasts(spark, sf001):
    df = catalog.build_call_fact(spark, sf001)
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PushedFilters: [IsNotNull(row_date), GreaterThanOrEqual(row_date,2020-01-01), LessThanOrEqual(row_date,2022-07-03)]" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Only measures the fact needs are read: the untrusted source totals are pruned away.
    scan = [line for line in plan.splitlines() if "queue_interval.parquet" in line and "ReadSchema" in line][0]
    assert "offered:" not in scan.split("ReadSchema")[1] and "handled:" not in scan.split("ReadSchema")[1]


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = plan_of(catalog.top_clients_by_offered_month(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_rollup_aggregates_partially_before_shuffle(spark, sf001):
    plan = plan_of(catalog.rollup_intervals(spark, sf001))
    assert "partial_sum" in plan and plan.count("Exchange") == 1


PLAN_CHECKED = [
    "rollup_intervals", "select_client_columns", "fill_unknown_attributes", "resolve_lob_segment",
    "unmapped_queue_days", "queue_name_admission", "offered_regime_comparison", "build_lob_map",
    "build_call_fact", "distinct_loss_audit", "window_split_difference", "top_abandon_queues_by_week",
    "rolling_7day_offered_by_queue", "week_over_week_lob_change", "lob_share_by_month", "daily_anomaly_queues",
    "smoothed_daily_offered", "peak_interval_by_queue", "interval_load_profile", "client_name_variants",
    "queue_activity_vs_dimension", "overlapping_queue_versions", "dimension_validity_spans",
    "plan_refresh_requests", "plan_stale_day_reruns", "approx_distinct_clients_by_lob_month", "approx_asa_median_by_queue",
    "approx_heavy_clients", "forecast_daily_offered_by_lob", "unmapped_queue_lob_classifier",
]


def test_no_query_pairs_rows_or_runs_row_at_a_time_python(spark, sf0001):
    for name in PLAN_CHECKED:
        plan = plan_of(getattr(catalog, name)(spark, sf0001))
        assert "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan, name
