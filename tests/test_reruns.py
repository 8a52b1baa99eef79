"""Stale days are found, joined into windows and refreshed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from queuemetrics.config import RunWindow
from queuemetrics.plans.refresh import refresh_call_fact
from queuemetrics.plans.reruns import plan_stale_day_reruns, refresh_stale_days
from queuemetrics.schemas import FACT_COLUMNS
from queuemetrics.sources import sinks
from queuemetrics.sources.storage import new_work_database

from rows import ALL, canon, dim_frame, fact_frame, mart_frame, mart_row

D = dt.date


def fact_row(day, stamp):
    return {"metrictype": "vq_call_metrics", "row_date": day, "vq_name": "vq_old", "offered": 99, "skilldatalastupdatedate": stamp}


def at(day):
    return dt.datetime.combine(day, dt.time(23, 59))


def test_windows_of_missing_and_late_days(spark):
    mart = mart_frame(spark, [
        # Missing on both sides of the day from which runs use the newer formulas.
        *[mart_row(row_date=D(2019, 12, 30) + dt.timedelta(days=i)) for i in range(4)],
        # Two late rows and one in time; the stamp's own day still counts as in time.
        mart_row(row_date=D(2021, 3, 1), loaded_at=at(D(2021, 3, 5))), mart_row(row_date=D(2021, 3, 1), loaded_at=at(D(2021, 3, 6))),
        mart_row(row_date=D(2021, 3, 1), loaded_at=at(D(2021, 3, 6))),
        mart_row(row_date=D(2021, 3, 2)), mart_row(row_date=D(2021, 3, 2)),
        # Up to date, so it ends the window before it.
        mart_row(row_date=D(2021, 3, 3), loaded_at=at(D(2021, 3, 5))),
        mart_row(row_date=D(2021, 3, 4), loaded_at=at(D(2021, 3, 6))),
        # A day that the mart lacks ends a window too.
        mart_row(row_date=D(2021, 3, 6)),
        mart_row(row_date=None, loaded_at=at(D(2023, 1, 1))),
    ])
    fact = fact_frame(spark, [
        fact_row(D(2021, 3, 1), D(2021, 3, 4)), fact_row(D(2021, 3, 1), D(2021, 3, 5)), fact_row(D(2021, 3, 3), D(2021, 3, 5)),
        fact_row(D(2021, 3, 4), D(2021, 3, 5)), fact_row(D(2021, 3, 5), D(2021, 1, 1)), fact_row(D(2019, 1, 1), D(2019, 1, 1))])
    assert canon(plan_stale_day_reruns(mart, fact).collect()) == [
        (D(2019, 12, 30), D(2019, 12, 31), 2, 0), (D(2020, 1, 1), D(2020, 1, 2), 2, 0),
        (D(2021, 3, 1), D(2021, 3, 2), 1, 2), (D(2021, 3, 4), D(2021, 3, 4), 0, 1), (D(2021, 3, 6), D(2021, 3, 6), 1, 0)]
    assert plan_stale_day_reruns(mart.limit(0), fact).collect() == []
    assert plan_stale_day_reruns(mart, fact.limit(0)).agg(F.sum("missing_days")).first()[0] == 9


def test_stale_days_are_refreshed_and_others_left(spark):
    queue, db = "vq_specialty_001", new_work_database(spark, "test")
    mart = mart_frame(spark, [
        mart_row(row_date=D(2019, 12, 31), vq_name=queue, accepted=1, entered=7), mart_row(row_date=D(2020, 1, 1), vq_name=queue, accepted=2, entered=7),
        mart_row(row_date=D(2021, 3, 1), vq_name=queue, accepted=3), mart_row(row_date=D(2021, 3, 9), vq_name=queue, accepted=4)])
    dim = dim_frame(spark, [(queue, "rx specialty", "x", "x", "x", *ALL, 1)])
    sinks.save_day_table(fact_frame(spark, [fact_row(D(2021, 3, 1), D(2021, 3, 1)), fact_row(D(2021, 3, 9), D(2021, 3, 8))]), f"{db}.fact")
    done = refresh_stale_days(mart, dim, f"{db}.fact", f"{db}.summary")
    assert canon(done.collect()) == [
        (D(2019, 12, 31), D(2019, 12, 31), 1, 0, 1, 7, 1, 0), (D(2020, 1, 1), D(2020, 1, 1), 1, 0, 1, 2, 2, 0),
        (D(2021, 3, 9), D(2021, 3, 9), 0, 1, 1, 4, 4, 0)]
    held = {r.row_date: r.offered for r in spark.table(f"{db}.fact").collect()}
    assert held == {D(2019, 12, 31): 7, D(2020, 1, 1): 2, D(2021, 3, 1): 99, D(2021, 3, 9): 4}
    assert plan_stale_day_reruns(mart, spark.table(f"{db}.fact")).collect() == []
    assert refresh_stale_days(mart, dim, f"{db}.fact", f"{db}.summary").collect() == []
    # Each window holds what a run of its own would have written.
    refresh_call_fact(mart, dim, f"{db}.alone", RunWindow(D(2019, 12, 31), D(2019, 12, 31)))
    day = F.col("row_date") == D(2019, 12, 31)
    rows = lambda table: canon(spark.table(table).where(day).select(*FACT_COLUMNS).collect())
    assert rows(f"{db}.fact") == rows(f"{db}.alone")
