"""Refresh semantics: whole days are replaced, reruns are stable, other days are untouched."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from queuemetrics.config import RunWindow
from queuemetrics.operators.fact import build_call_fact
from queuemetrics.plans.refresh import (
    client_attribution_shift,
    number_by_time,
    plan_refresh_requests,
    refresh_call_fact,
    refresh_day_set,
    run_refresh_requests,
    summarize_day,
)
from queuemetrics.schemas import FACT_COLUMNS
from queuemetrics.sources import sinks
from queuemetrics.sources.storage import new_work_database

from rows import ALL, canon, dim_frame, fact_frame, mart_frame, mart_row

D = dt.date
WINDOW = RunWindow(D(2021, 3, 1), D(2021, 3, 3))
DIM = [("vq_specialty_001", "rx specialty", "x", "x", "x", *ALL, 1)]


def old_fact_row(day, client="Old\tName"):
    # Made-up earlier fact rows, one with an unscrubbed client name.
    row = {c: None for c in FACT_COLUMNS}
    row.update(metrictype="vq_call_metrics", row_date=day, vq_name="vq_old", ent_client=client, offered=99,
               skilldatalastupdatedate=D(2021, 1, 1))
    return row


@pytest.fixture()
def target(spark):
    table = f"{new_work_database(spark, 'test')}.fact_{uuid.uuid4().hex[:6]}"
    seed = fact_frame(spark, [old_fact_row(d) for d in (D(2021, 2, 28), D(2021, 3, 1), D(2021, 3, 2), D(2021, 3, 4))])
    sinks.save_day_table(seed, table)
    return table


def mart(spark):
    rows = [mart_row(row_date=D(2021, 3, 1), vq_name="vq_specialty_001", accepted=2),
            mart_row(row_date=D(2021, 3, 3), vq_name="vq_specialty_001", accepted=1, ent_client="Acme "),
            mart_row(row_date=D(2021, 3, 2), vq_name="vq_xf_001", accepted=5)]
    return mart_frame(spark, rows)


def table_rows(spark, table, where=None):
    df = spark.table(table).select(*FACT_COLUMNS)
    df = df if where is None else df.where(where)
    return canon(df.collect())


def test_refresh_replaces_whole_days_and_reruns_stably(spark, target):
    m, dim = mart(spark), dim_frame(spark, DIM)
    refresh_call_fact(m, dim, target, WINDOW)
    days = sorted({r.row_date for r in spark.table(target).collect()})
    # 3/2 had only excluded calls, so its old rows are gone and nothing replaces them.
    assert days == [D(2021, 2, 28), D(2021, 3, 1), D(2021, 3, 3), D(2021, 3, 4)]
    inside = table_rows(spark, target, F.col("row_date").between(WINDOW.start, WINDOW.end))
    expected = canon(build_call_fact(m, dim, WINDOW).select(*FACT_COLUMNS).collect())
    assert inside == expected
    outside = [r for r in spark.table(target).collect() if not (WINDOW.start <= r.row_date <= WINDOW.end)]
    assert {r.ent_client for r in outside} == {"Old\tName"} and len(outside) == 2
    first = table_rows(spark, target)
    refresh_call_fact(m, dim, target, WINDOW)
    assert table_rows(spark, target) == first


def test_empty_mart_clears_the_window(spark, target):
    empty = mart_frame(spark, [])
    refresh_call_fact(empty, dim_frame(spark, DIM), target, WINDOW)
    days = sorted({r.row_date for r in spark.table(target).collect()})
    assert days == [D(2021, 2, 28), D(2021, 3, 4)]


def test_rows_outside_the_window_are_rejected(spark, target):
    stray = fact_frame(spark, [old_fact_row(D(2021, 5, 1))])
    with pytest.raises(Exception):
        sinks.replace_day_range(stray, target, WINDOW.start, WINDOW.end)


def test_summary_refresh_only_touches_its_window(spark, target):
    summary = f"{target}_summary"
    from queuemetrics.plans.refresh import refresh_summary_day

    refresh_summary_day(spark.table(target), summary, D(2021, 2, 1), D(2021, 3, 31))
    before = canon(spark.table(summary).where(F.col("row_date") != D(2021, 3, 1)).collect())
    refresh_call_fact(mart(spark), dim_frame(spark, DIM), target, RunWindow(D(2021, 3, 1), D(2021, 3, 1)))
    got = refresh_summary_day(spark.table(target), summary, D(2021, 3, 1), D(2021, 3, 1)).collect()
    assert [(r.row_date, r.offered) for r in got] == [(D(2021, 3, 1), 2)]
    after = canon(spark.table(summary).where(F.col("row_date") != D(2021, 3, 1)).collect())
    assert after == before
    assert summarize_day(spark.table(target), D(2021, 3, 1), D(2021, 3, 1)).count() == 1


def test_day_set_refresh_uses_month_runs(spark, target):
    m, dim = mart(spark), dim_frame(spark, DIM)
    refresh_day_set(m, dim, target, [D(2021, 3, 3)])
    got = [r for r in spark.table(target).collect() if r.row_date == D(2021, 3, 3)]
    assert len(got) == 1 and got[0].ent_client == "Acme" and got[0].offered == 1
    assert len([r for r in spark.table(target).collect() if r.row_date == D(2021, 3, 1)]) == 1


def test_plan_refresh_requests(spark):
    at = dt.datetime(2023, 4, 1, 12, 0)
    rows = [
        (3, D(2020, 1, 1), D(2020, 1, 31), 1, at),
        (1, D(2019, 12, 1), D(2020, 1, 31), 0, at),
        (2, D(2021, 1, 10), D(2021, 1, 1), 1, at),
        (4, D(2021, 1, 1), None, 1, at),
        (5, D(2020, 1, 1), D(2020, 1, 31), 1, at - dt.timedelta(days=1)),
    ]
    df = spark.createDataFrame(rows, "request_id long, start_date date, end_date date, use_original_ent_client int, requested_at timestamp_ntz")
    got = {r.request_id: (r.accepted, r.run_order, r.new_formulas) for r in plan_refresh_requests(df).collect()}
    assert got == {5: (True, 1, True), 1: (True, 2, False), 3: (True, 3, True), 2: (False, None, None), 4: (False, None, None)}


def test_requests_leave_what_running_them_in_order_leaves(spark, target):
    rows = [mart_row(row_date=day, vq_name="vq_specialty_001", accepted=n, entered=10 * n, ent_client="Acme",
                     cagtfn_ent_client="Tollfree")
            for day, n in ((D(2019, 12, 31), 1), (D(2021, 3, 1), 2), (D(2021, 3, 3), 3), (D(2021, 3, 4), 4))]
    m, dim = mart_frame(spark, rows), dim_frame(spark, DIM)
    at = dt.datetime(2023, 4, 1, 12, 0)
    asked = [(1, D(2019, 12, 31), D(2021, 3, 2), 0, at), (2, D(2021, 3, 2), D(2021, 3, 3), 1, at + dt.timedelta(days=1)),
             (3, D(2021, 3, 9), D(2021, 3, 1), 1, at), (4, D(2023, 1, 1), D(2023, 1, 2), 1, at + dt.timedelta(days=2))]
    requests = spark.createDataFrame(
        asked, "request_id long, start_date date, end_date date, use_original_ent_client int, requested_at timestamp_ntz")
    got = {r.request_id: tuple(r)[1:] for r in run_refresh_requests(m, dim, requests, target, f"{target}_summary").collect()}
    # A run that starts before 2020 counts entered calls; days outside all windows keep their old row.
    assert got == {1: (1, 2, 30, 3, 0, 2, 427), 2: (2, 1, 3, 3, 0, 1, 2), 4: (3, 0, None, None, None, 0, 2)}
    held = {r.row_date: (r.ent_client, r.offered) for r in spark.table(target).collect()}
    assert held == {D(2019, 12, 31): ("Tollfree", 10), D(2021, 3, 1): ("Tollfree", 20), D(2021, 3, 3): ("Acme", 3),
                    D(2021, 3, 4): ("Old\tName", 99)}
    one_by_one = f"{target}_each"
    sinks.save_day_table(fact_frame(spark, [old_fact_row(d) for d in (D(2021, 2, 28), D(2021, 3, 1), D(2021, 3, 2), D(2021, 3, 4))]), one_by_one)
    for _, start, end, original, _ in (asked[0], asked[1], asked[3]):
        refresh_call_fact(m, dim, one_by_one, RunWindow(start, end, original == 1))
    assert table_rows(spark, target) == table_rows(spark, one_by_one)


def test_client_attribution_moves_calls_between_clients(spark):
    rows = [mart_row(vq_name="vq_specialty_001", entered=5, ent_client="Acme ", cagtfn_ent_client="Other"),
            mart_row(vq_name="vq_specialty_001", entered=2, ent_client="-", cagtfn_ent_client="ACME"),
            mart_row(vq_name="vq_specialty_001", entered=1, ent_client="Same", cagtfn_ent_client="same")]
    shift = client_attribution_shift(mart_frame(spark, rows), dim_frame(spark, DIM), D(2019, 10, 1), D(2023, 3, 31))
    assert {tuple(r) for r in shift.collect()} == {
        (D(2021, 3, 1), "acme", 5, 2, -3), (D(2021, 3, 1), "other", 0, 5, 5),
        (D(2021, 3, 1), "unassigned", 2, 0, -2), (D(2021, 3, 1), "same", 1, 1, 0)}


def test_numbering_holds_on_many_wide_rows(spark):
    rows = 300_000
    df = spark.range(0, rows, numPartitions=7).select(
        ((F.col("id") * 7919) % rows).alias("k"), F.sha2(F.col("id").cast("string"), 512).alias("filler"))
    timed = df.withColumn("at", F.timestamp_seconds(1_600_000_000 + F.floor(F.col("k") / 3) * 100))
    numbered = number_by_time(timed, "at", "k", "n")
    assert numbered.where("n <> k + 1").count() == 0
    assert numbered.agg(F.count("*"), F.countDistinct("n")).first() == (rows, rows)


def test_failed_replacement_leaves_the_table_as_it_was(spark, target):
    before = table_rows(spark, target)
    outside = fact_frame(spark, [old_fact_row(D(2021, 3, 1), "New"), old_fact_row(D(2021, 5, 1), "New")])
    with pytest.raises(Exception, match="outside"):
        sinks.replace_day_range(outside, target, D(2021, 3, 1), D(2021, 3, 2))
    with pytest.raises(Exception, match="outside"):
        sinks.replace_days(outside, target, [D(2021, 3, 1), D(2021, 3, 2)])
    assert table_rows(spark, target) == before


def files_by_day(spark, table):
    rows = spark.table(table).select("row_date", F.input_file_name().alias("file")).distinct().collect()
    return {r.row_date: r.file for r in rows}


def test_scrub_rewrites_only_days_that_need_it(spark, target):
    from queuemetrics.plans.refresh import scrub_clients_in_range

    sinks.overwrite_partitions(fact_frame(spark, [
        old_fact_row(D(2021, 3, 1), "Clean"), old_fact_row(D(2021, 3, 1), None),
        old_fact_row(D(2021, 3, 2), "Clean"), old_fact_row(D(2021, 3, 2), " Outer"), old_fact_row(D(2021, 3, 2), "No\u00a0break")]), target)
    before = files_by_day(spark, target)
    done = scrub_clients_in_range(spark, target, D(2021, 3, 1), D(2021, 3, 3))
    assert [tuple(r) for r in done.collect()] == [(D(2021, 3, 2), 2, 3)]
    after = files_by_day(spark, target)
    assert {day for day in before if before[day] != after[day]} == {D(2021, 3, 2)}
    clients = canon(spark.table(target).select("row_date", "ent_client").collect())
    assert clients == canon([(D(2021, 2, 28), "Old\tName"), (D(2021, 3, 1), "Clean"), (D(2021, 3, 1), None), (D(2021, 3, 2), "Clean"),
                             (D(2021, 3, 2), "Outer"), (D(2021, 3, 2), "Nobreak"), (D(2021, 3, 4), "Old\tName")])
    assert scrub_clients_in_range(spark, target, D(2021, 3, 1), D(2021, 3, 3)).collect() == []


def test_update_day_range_rewrites_only_its_days(spark, target):
    assert sinks.update_day_range(spark, target, D(2021, 3, 1), D(2021, 3, 2), {"ent_client": F.lit("x")}) == 2
    clients = {r.row_date: r.ent_client for r in spark.table(target).collect()}
    assert clients == {D(2021, 2, 28): "Old\tName", D(2021, 3, 1): "x", D(2021, 3, 2): "x", D(2021, 3, 4): "Old\tName"}


def test_stage_views_are_registered(spark):
    from queuemetrics.plans.refresh import register_stage_views

    stages = register_stage_views(mart(spark), dim_frame(spark, DIM), WINDOW, prefix="t_")
    assert set(stages) == {"distinct_attributes", "queue_exceptions", "daily_rollup", "lob_map"}
    assert spark.sql("SELECT count(*) FROM t_daily_rollup").first()[0] == 3
    assert spark.sql("SELECT lobbucket FROM t_lob_map").first()[0] == "specialty"
