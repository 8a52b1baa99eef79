"""Streaming jobs: results equal the batch answer, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from queuemetrics.plans.data_quality import flag_interval_rows, quarantined_interval_rows
from queuemetrics.plans.refresh import refresh_day_set
from queuemetrics.schemas import FACT_COLUMNS
from queuemetrics.sources import landing, sinks
from queuemetrics.sources.storage import new_job_dir, new_work_database
from queuemetrics.streaming import jobs

from rows import ALL, canon, dim_frame, mart_frame, mart_row

D = dt.date


def arrivals():
    """Three batches of interval rows; the third carries a late row for an old day and bad rows."""
    first = [mart_row(row_date=D(2021, 3, 1), vq_name=q, entered=2, accepted=1) for q in ("vq_specialty_001", "vq_a")]
    second = [mart_row(row_date=D(2021, 3, 2), vq_name="vq_specialty_001", entered=3, abandoned=1),
              mart_row(row_date=D(2021, 3, 2), vq_name=None, entered=1)]
    third = [mart_row(row_date=D(2021, 3, 1), vq_name="vq_specialty_001", entered=4, accepted=4),
             mart_row(row_date=None, vq_name="vq_a", entered=1),
             mart_row(row_date=D(2021, 3, 2), vq_name="vq_a", entered=-1, accepted=None)]
    return [first, second, third]


def land(spark, folder, batch_rows):
    mart_frame(spark, batch_rows).coalesce(1).write.mode("append").parquet(folder)


def test_daily_totals_stream_resumes_without_double_counting(spark):
    root = new_job_dir(spark, "test-totals")
    folder, ckpt = f"{root}/landing", f"{root}/ckpt"
    table = f"{new_work_database(spark, 'test')}.totals_{uuid.uuid4().hex[:6]}"
    batches = arrivals()
    land(spark, folder, batches[0])
    jobs.start_daily_queue_totals(spark, folder, table, ckpt, max_files_per_trigger=1).awaitTermination()
    for b in batches[1:]:
        land(spark, folder, b)
    jobs.start_daily_queue_totals(spark, folder, table, ckpt, max_files_per_trigger=1).awaitTermination()
    # A restart with nothing new changes nothing.
    jobs.start_daily_queue_totals(spark, folder, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = canon(spark.table(table).select(*jobs.TOTALS_SCHEMA.fieldNames()).collect())
    everything = mart_frame(spark, [r for b in batches for r in b])
    expected = canon(jobs.daily_queue_totals(everything).select(*jobs.TOTALS_SCHEMA.fieldNames()).collect())
    assert got == expected
    assert {(r.row_date, r.vq_name): r.entered for r in spark.table(table).collect()}[(D(2021, 3, 1), "vq_specialty_001")] == 6


def test_daily_totals_stream_writes_one_file_a_day(spark):
    root = new_job_dir(spark, "test-files")
    table = f"{new_work_database(spark, 'test')}.totals"
    land(spark, f"{root}/landing", [mart_row(row_date=D(2021, 3, day), vq_name=f"vq_{q}") for day in (1, 2, 3) for q in range(40)])
    jobs.start_daily_queue_totals(spark, f"{root}/landing", table, f"{root}/ckpt").awaitTermination()
    assert spark.table(table).count() == 120
    assert len(spark.table(table).inputFiles()) == 3


def test_quarantine_stream_matches_batch_validation(spark):
    root = new_job_dir(spark, "test-quarantine")
    folder, ckpt = f"{root}/landing", f"{root}/ckpt"
    db = new_work_database(spark, "test")
    clean, quarantine = f"{db}.clean", f"{db}.quarantine"
    batches = arrivals()
    for i, b in enumerate(batches):
        land(spark, folder, b)
        jobs.start_interval_quarantine(spark, folder, clean, quarantine, ckpt).awaitTermination()
    everything = mart_frame(spark, [r for b in batches for r in b])
    cols = ["row_date", "vq_name", "entered", "problem"]
    expected = canon(quarantined_interval_rows(flag_interval_rows(everything)).select(*cols).collect())
    assert canon(spark.table(quarantine).select(*cols).collect()) == expected
    assert spark.table(clean).count() == 4
    assert sorted(r.problem for r in spark.table(quarantine).collect()) == ["negative", "null_date", "null_queue"]


def test_quarantine_stream_writes_clean_rows_where_they_are_read(spark):
    root = new_job_dir(spark, "test-in-place")
    db = new_work_database(spark, "test")
    for queue in ("vq_a", "vq_b", "vq_c"):
        land(spark, f"{root}/landing", [mart_row(row_date=D(2021, 3, day), vq_name=queue) for day in (1, 2)])
    jobs.start_interval_quarantine(spark, f"{root}/landing", f"{db}.clean", f"{db}.quarantine", f"{root}/ckpt").awaitTermination()
    files = spark.table(f"{db}.clean").groupBy(F.input_file_name()).agg(F.collect_list("vq_name").alias("queues")).collect()
    assert sorted(r.queues for r in files) == [["vq_a"] * 2, ["vq_b"] * 2, ["vq_c"] * 2]


def test_a_second_stream_adds_to_the_quarantine_tables(spark):
    root = new_job_dir(spark, "test-second-stream")
    db = new_work_database(spark, "test")
    clean, quarantine = f"{db}.clean", f"{db}.quarantine"
    for i, rows in enumerate(arrivals()):
        land(spark, f"{root}/landing-{i}", rows)
        jobs.start_interval_quarantine(spark, f"{root}/landing-{i}", clean, quarantine, f"{root}/ckpt-{i}").awaitTermination()
    assert spark.table(clean).count() == 4 and spark.table(quarantine).count() == 3


def test_fact_refresh_by_arrival_rebuilds_touched_days(spark):
    root = new_job_dir(spark, "test-arrival")
    folder, ckpt = f"{root}/landing", f"{root}/ckpt"
    db = new_work_database(spark, "test")
    streamed, batch = f"{db}.streamed", f"{db}.batch"
    dim = dim_frame(spark, [("vq_specialty_001", "rx specialty", "x", "x", "x", *ALL, 1)])
    batches = arrivals()
    for b in batches:
        land(spark, folder, b)
    jobs.start_fact_refresh_by_arrival(spark, folder, dim, streamed, ckpt, max_files_per_trigger=1).awaitTermination()
    everything = spark.read.parquet(folder)
    refresh_day_set(everything, dim, batch, [D(2021, 3, 1), D(2021, 3, 2)])
    rows = lambda t: canon(spark.table(t).select(*FACT_COLUMNS).collect())
    assert rows(streamed) == rows(batch)
    assert spark.table(streamed).where(F.col("row_date") == D(2021, 3, 1)).count() == 2


def test_fact_refresh_by_arrival_reads_a_batch_once(spark):
    db = new_work_database(spark, "test")
    landing.create_landed_mart(spark, f"{db}.landed")
    dim = dim_frame(spark, [("vq_specialty_001", "rx specialty", "x", "x", "x", *ALL, 1)])
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    for number, rows in enumerate(arrivals()):
        before = read.value
        batch = mart_frame(spark, rows)
        batch = batch.mapInArrow(counted, batch.schema)
        batch.persist = None  # A batch is stored by day; caching it too would hold it twice.
        jobs.refresh_touched_days(f"{db}.landed", dim, f"{db}.fact", "stream")(batch, number)
        assert read.value - before == len(rows)
        key = jobs._batch_key("stream", number)
        assert set(landing.delivered_days(spark, f"{db}.landed", key)) == {r["row_date"] for r in rows if r["row_date"]}
    assert spark.table(f"{db}.fact").where(F.col("row_date") == D(2021, 3, 1)).count() == 2


def test_landed_days_are_read_alone_and_a_repeated_batch_replaces_itself(spark):
    table = f"{new_work_database(spark, 'test')}.landed"
    landing.create_landed_mart(spark, table)
    assert landing.newest_landed_day(spark, table) is None
    for number, rows in enumerate(arrivals()):
        landing.land_rows(mart_frame(spark, rows), table, F.lit(number))
    landing.land_rows(mart_frame(spark, arrivals()[2]), table, F.lit(2))
    assert spark.table(table).count() == sum(len(rows) for rows in arrivals())
    assert landing.newest_landed_day(spark, table) == D(2021, 3, 2)
    day = landing.landed_days(spark, table, [D(2021, 3, 1)])
    assert sorted((r.vq_name, r.entered) for r in day.collect()) == [("vq_a", 2), ("vq_specialty_001", 2), ("vq_specialty_001", 4)]
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(row_date" in plan and "DataFilters: []" in plan


def test_newest_day_of_files_with_and_without_statistics(spark):
    rows = mart_frame(spark, [r for batch in arrivals() for r in batch]).repartition(3)
    path, undated = new_job_dir(spark, "test-footers"), new_job_dir(spark, "test-undated")
    rows.write.parquet(path)
    assert landing.newest_day_of_files(spark, path) == D(2021, 3, 2)
    # A file without any day has no statistics to go by.
    rows.write.parquet(undated)
    rows.where("row_date IS NULL").coalesce(1).write.mode("append").parquet(undated)
    assert landing.newest_day_of_files(spark, undated) == D(2021, 3, 2)
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_overwrite_partitions_replaces_only_present_partitions(spark):
    table = f"{new_work_database(spark, 'test')}.parts"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "batch_id long, v string")
    sinks.create_partitioned_table(spark, table, df.select("v", "batch_id").schema, "batch_id")
    sinks.overwrite_partitions(df, table, "batch_id")
    sinks.overwrite_partitions(spark.createDataFrame([(2, "c")], "batch_id long, v string"), table, "batch_id")
    assert canon(spark.table(table).collect()) == [("a", 1), ("c", 2)]
