"""The counts after each refresh step equal those of the steps' own queries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from queuemetrics.config import RunWindow
from queuemetrics.plans import catalog
from queuemetrics.plans.stage_audit import STAGES, refresh_stage_audit
from queuemetrics.sources import tables
from queuemetrics.sources.storage import new_work_database

from rows import ALL, canon, dim_frame, mart_frame, mart_row

D = dt.date


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_counts_equal_those_of_each_step(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    window = catalog.REPORT_WINDOW
    labelled = catalog.assign_lob_versions(spark, folder)
    admission = catalog.queue_name_admission(spark, folder).where("admitted").select("vq_name")
    steps = {
        "mart": tables.queue_interval(spark, folder).where(F.col("row_date").between(window.start, window.end)),
        "rollup": catalog.rollup_intervals(spark, folder),
        "labelled": labelled,
        "admitted": labelled.join(admission, "vq_name", "left_semi"),
        "offered": catalog.reportable_rollup_rows(spark, folder),
        "fact": catalog.build_call_fact(spark, folder),
    }
    months = [D(y, m, 1) for y in (2020, 2021, 2022) for m in range(1, 13) if (y, m) <= (2022, 7)]
    expected = {(month, stage): (0, 0) for month in months for stage in STAGES}
    for stage, rows in steps.items():
        handled = F.coalesce(F.sum("handled" if stage == "fact" else "accepted"), F.lit(0))
        for r in rows.groupBy(F.trunc("row_date", "month").alias("m")).agg(F.count("*").alias("n"), handled.alias("h")).collect():
            expected[r.m, stage] = (r.n, r.h)
    got = catalog.refresh_stage_audit(spark, folder)
    assert got.dtypes == [("month", "date"), ("stage", "int"), ("stage_name", "string"), ("row_count", "bigint"), ("handled", "bigint")]
    assert {(r.month, r.stage_name): (r.row_count, r.handled) for r in got.collect()} == expected


def test_each_run_replaces_the_staged_tables(spark):
    database = new_work_database(spark, "test")
    dim = dim_frame(spark, [("vq_specialty_001", "rx specialty", "x", "x", "x", *ALL, 1)])
    window = RunWindow(D(2021, 3, 15), D(2021, 4, 2))
    for calls in (5, 2):
        mart = mart_frame(spark, [mart_row(row_date=D(2021, 3, 20), vq_name=q, accepted=calls) for q in ("vq_specialty_001", "vq_xf_1")])
        got = canon(refresh_stage_audit(mart, dim, window, database).collect())
    assert spark.table(f"{database}.daily_rollup").agg(F.sum("accepted")).first()[0] == 4
    march = {"mart": (2, 4), "rollup": (2, 4), "labelled": (2, 4), "admitted": (1, 2), "offered": (1, 2), "fact": (1, 2)}
    assert got == canon([(D(2021, 3, 1), i, name, *march[name]) for i, name in enumerate(STAGES, 1)]
                        + [(D(2021, 4, 1), i, name, 0, 0) for i, name in enumerate(STAGES, 1)])
