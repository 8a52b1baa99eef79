"""A rollup merged from deliveries equals rolling up all rows at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import assert_same, duck_connection
from queuemetrics.config import RunWindow
from queuemetrics.operators import partial_rollup
from queuemetrics.operators.fact import build_call_fact
from queuemetrics.operators.rollup import rollup_intervals
from queuemetrics.plans import catalog
from queuemetrics.plans.reference_sql import reference_sql
from queuemetrics.schemas import ROLLUP_KEYS
from queuemetrics.sources.storage import new_work_database

from rows import ALL, canon, dim_frame, mart_frame, mart_row

D = dt.date
START, END = D(2021, 2, 27), D(2021, 3, 5)


def test_merged_deliveries_equal_one_rollup(spark):
    table = f"{new_work_database(spark, 'test')}.partial"
    partial_rollup.create_partial_rollup(spark, table)
    queue = "vq_specialty_001"
    first = [mart_row(row_date=D(2021, 2, 28), vq_name=queue, accepted=2, max_abandoned_time=9),
             mart_row(row_date=D(2021, 3, 1), vq_name=queue, accepted=1, max_abandoned_time=4), mart_row(row_date=None, accepted=7)]
    late = [mart_row(row_date=D(2021, 3, 1), vq_name=queue, accepted=3, max_abandoned_time=2),
            mart_row(row_date=D(2021, 3, 1), vq_name=queue, accepted=3, max_abandoned_time=2),
            mart_row(row_date=D(2021, 3, 1), vq_name=None, accepted=None), mart_row(row_date=D(2021, 3, 9), vq_name=queue, accepted=5)]
    everything = mart_frame(spark, first + late)
    columns = rollup_intervals(everything, START, END).columns
    rows = lambda df: canon(df.select(*columns).collect())
    merged = lambda: partial_rollup.merged_rollup(spark, table, START, END)

    partial_rollup.store_deliveries(mart_frame(spark, first), table, F.lit(1))
    assert rows(merged()) == rows(rollup_intervals(mart_frame(spark, first), START, END))
    # The late delivery arrives twice and counts once; its repeated rows count each time.
    for _ in range(2):
        partial_rollup.store_deliveries(mart_frame(spark, late), table, F.lit(2))
    expected = rows(rollup_intervals(everything, START, END))
    assert rows(merged()) == expected
    assert merged().where(F.col("row_date") == D(2021, 3, 1)).agg(F.sum("accepted"), F.max("max_abandoned_time")).first() == (7, 4)

    dim = dim_frame(spark, [(queue, "rx specialty", "x", "x", "x", *ALL, 1)])
    window = RunWindow(START, END)
    assert canon(build_call_fact(everything, dim, window, rollup=merged()).collect()) == canon(build_call_fact(everything, dim, window).collect())


def test_query_matches_the_plain_rollup(spark, sf001, odd):
    for folder in (sf001, odd):
        got = catalog.rollup_of_deliveries(spark, folder)
        assert set(got.columns) >= set(ROLLUP_KEYS)
        assert_same(got, duck_connection(folder), reference_sql("rollup_intervals"))
