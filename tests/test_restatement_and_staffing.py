"""Relabelled facts, summaries of changed days, large dimensions and staffing."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from queuemetrics.operators.dimension import build_lob_map
from queuemetrics.operators.enrich import assign_lob_versions
from queuemetrics.operators.rollup import rollup_intervals
from queuemetrics.plans import catalog
from queuemetrics.plans.refresh import refresh_summary_day, summarize_day
from queuemetrics.plans.restatement import restate_fact_lob, restated_labels
from queuemetrics.plans.staffing import agents_for
from queuemetrics.sources import sinks, tables
from queuemetrics.sources.storage import new_work_database

from rows import ALL, canon, dim_frame, fact_frame

D = dt.date

# Every fact row with the buckets of its valid map rows, by a plain join.
LABELS_BY_PLAIN_JOIN = """
WITH f AS (SELECT row_number() OVER () AS id, * FROM fact),
b AS (SELECT f.id, count(DISTINCT coalesce('=' || m.lobbucket, 'null')) AS buckets, any_value(m.lobbucket) AS bucket
      FROM f JOIN lob_map m ON f.vq_name = m.vq_name AND f.row_date BETWEEN m.startdate AND m.enddate GROUP BY f.id)
SELECT date_trunc('month', row_date)::DATE AS month, lob AS old_lob,
       CASE WHEN buckets > 1 THEN lob WHEN bucket = 'custservc' THEN coalesce(nullif(ent_sector, '-'), 'unknown') ELSE bucket END AS new_lob,
       coalesce(buckets > 1, false) AS ambiguous, count(*) AS fact_rows, sum(offered)::BIGINT AS offered
FROM f LEFT JOIN b USING (id) GROUP BY ALL
"""


def fact_row(day, queue, lob=None, segment=None, sector="care", offered=1):
    return {"metrictype": "vq_call_metrics", "row_date": day, "vq_name": queue, "lob": lob, "callcenter_segment": segment,
            "ent_sector": sector, "offered": offered, "skilldatalastupdatedate": D(2021, 1, 1)}


@pytest.mark.parametrize("folder_name", ["sf0001", "odd"])
def test_labels_equal_those_of_a_plain_join(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    labelled = restated_labels(tables.call_fact(spark, folder), tables.queue_attributes(spark, folder))
    got = labelled.groupBy(F.trunc("row_date", "month"), "lob", "new_lob", "ambiguous").agg(F.count("*"), F.sum("offered"))
    con = duckdb.connect()
    lob_map = catalog.build_lob_map(spark, folder).toArrow()
    con.register("lob_map", lob_map)
    con.execute(f"CREATE VIEW fact AS SELECT * FROM read_parquet('{folder}/vq_call_fact.parquet')")
    assert canon(got.collect()) == canon(con.sql(LABELS_BY_PLAIN_JOIN).fetchall())


def test_restatement_rewrites_changed_days_and_their_summary(spark):
    db = new_work_database(spark, "test")
    dim = dim_frame(spark, [
        ("vq_specialty_001", "rx specialty", "x", "x", "x", *ALL, 1), ("vq_care", "rx hdp customer service", "x", "x", "x", *ALL, 1),
        ("vq_two", "rx specialty", "x", "x", "x", *ALL, 1), ("vq_two", "rx pharmacy help desk", "x", "x", "x", D(2021, 3, 2), D(2021, 3, 2), 1)])
    days = [D(2021, 3, 1), D(2021, 3, 2), D(2021, 3, 3)]
    rows = [fact_row(days[0], "vq_specialty_001", "old", "custsrvc"), fact_row(days[0], "vq_care", "care", "custsrvc"),
            fact_row(days[1], "vq_two", "kept", None, offered=None), fact_row(days[1], "vq_specialty_001", "specialty"),
            fact_row(days[2], "vq_gone", "old", None, offered=5)]
    sinks.save_day_table(fact_frame(spark, rows), f"{db}.fact")
    refresh_summary_day(spark.table(f"{db}.fact"), f"{db}.summary", days[0], days[2])
    files = lambda: {r.row_date: r.f for r in spark.table(f"{db}.fact").select("row_date", F.input_file_name().alias("f")).distinct().collect()}
    before = files()
    month = D(2021, 3, 1)
    assert canon(restate_fact_lob(f"{db}.fact", dim, f"{db}.summary").collect()) == canon([
        (month, "old", "specialty", False, 1, 1), (month, "care", "care", False, 1, 1), (month, "kept", "kept", True, 1, None),
        (month, "specialty", "specialty", False, 1, 1), (month, "old", None, False, 1, 5)])
    after = files()
    assert {day for day in days if before[day] != after[day]} == {days[0], days[2]}
    summary = spark.table(f"{db}.summary")
    assert canon(summary.collect()) == canon(summarize_day(spark.table(f"{db}.fact")).select(*summary.columns).collect())
    again = restate_fact_lob(f"{db}.fact", dim, f"{db}.summary")
    assert again.where(~F.col("old_lob").eqNullSafe(F.col("new_lob"))).count() == 0 and files() == after


def test_summary_rewrites_only_changed_days(spark):
    db = new_work_database(spark, "test")
    days = [D(2021, 3, 1), D(2021, 3, 2), D(2021, 3, 3)]
    files = lambda: {r.row_date: r.f for r in spark.table(f"{db}.summary").select("row_date", F.input_file_name().alias("f")).distinct().collect()}
    fact = fact_frame(spark, [fact_row(day, queue, queue) for day in days for queue in ("a", "b")])
    refresh_summary_day(fact, f"{db}.summary", days[0], days[2])
    before = files()
    changed = fact.withColumn("offered", F.when((F.col("row_date") == days[1]) & (F.col("vq_name") == "a"), 7).otherwise(F.col("offered")))
    changed = changed.where(F.col("row_date") != days[2])
    got = refresh_summary_day(changed, f"{db}.summary", days[0], days[2])
    after = files()
    assert after[days[0]] == before[days[0]] and after[days[1]] != before[days[1]] and set(after) == set(days[:2])
    assert canon(got.collect()) == canon(summarize_day(changed).select(*got.columns).collect())


def test_large_dimension_joins_by_month_with_the_same_result(spark, sf001, odd):
    for folder in (sf001, odd):
        start, end = catalog.REPORT_WINDOW.start, catalog.REPORT_WINDOW.end
        rollup, lob_map = rollup_intervals(tables.queue_interval(spark, folder), start, end), build_lob_map(tables.queue_attributes(spark, folder))
        columns = ["row_date", "vq_name", "lobbucket", "accepted", "group_combination_key"]
        small, large = (assign_lob_versions(rollup, lob_map, fits=fits, days=(start, end)) for fits in (True, False))
        assert small.columns == large.columns
        assert canon(small.select(*columns).collect()) == canon(large.select(*columns).collect())


def agents_by_formula(load, handle_time):
    n = math.floor(load) + 1
    while True:
        # Erlang C from its definition, each term in logarithms.
        terms = [k * math.log(load) - math.lgamma(k + 1) for k in range(n)]
        last = n * math.log(load) - math.lgamma(n + 1) + math.log(n / (n - load))
        top = max(*terms, last)
        waits = math.exp(last - top) / (sum(math.exp(t - top) for t in terms) + math.exp(last - top))
        if 1 - waits * math.exp(-(n - load) * 20 / handle_time) >= 0.8:
            return n
        n += 1


def test_agents_equal_the_formula(spark):
    cases = [(load, handle) for load in (0.001, 0.3, 1.0, 2.5, 9.99, 40.0, 333.3, 2000.0) for handle in (5.0, 300.0, 1e5)]
    df = spark.createDataFrame(cases, "load double, aht double")
    for row in df.withColumn("agents", agents_for(F.col("load"), F.col("aht"))).collect():
        assert row.agents == agents_by_formula(row.load, row.aht), row


def test_team_loads_follow_the_load_profile(spark, sf001, odd):
    for folder in (sf001, odd):
        got = catalog.agents_needed_by_team(spark, folder)
        assert got.dtypes == [("team", "string"), ("weekday", "int"), ("slot", "int"), ("calls", "double"), ("aht", "double"), ("agents", "bigint")]
        rows = got.collect()
        assert len({(r.team, r.weekday, r.slot) for r in rows}) == len(rows)
        for r in rows:
            usable = (r.calls or 0) > 0 and (r.aht or 0) > 0
            assert r.agents == (agents_by_formula(r.calls * r.aht / 1800, r.aht) if usable else None)
        calls: dict = {}
        for r in rows:
            calls[r.weekday, r.slot] = calls.get((r.weekday, r.slot), 0) + (r.calls or 0)
        for r in catalog.interval_load_profile(spark, folder).collect():
            assert calls[r.weekday, r.slot] == pytest.approx(r.avg_entered or 0)
