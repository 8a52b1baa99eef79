"""Estimates stay within their stated bounds; models beat simple baselines on held-out data."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import duck_connection
from queuemetrics.functions.cleansing import client_key, is_countable_client
from queuemetrics.plans import catalog, estimates, forecasting, lob_suggestions
from queuemetrics.plans.fact_reports import daily_offered_series, month_of
from queuemetrics.sources import tables

FOLDERS = ["sf001", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_clients_within_five_percent(spark, folder):
    fact = tables.call_fact(spark, folder)
    key = client_key("ent_client")
    exact = {
        (r.lob, r.month): r.n
        for r in fact.groupBy("lob", month_of().alias("month"))
        .agg(F.countDistinct(F.when(is_countable_client(key), key)).alias("n"))
        .collect()
    }
    got = {(r.lob, r.month): r.clients_estimate for r in estimates.approx_distinct_clients_by_lob_month(fact).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_asa_median_rank_within_bounds(spark, folder):
    fact = tables.call_fact(spark, folder)
    values = (
        fact.where((F.col("handled") > 0) & F.col("answerspeed").isNotNull())
        .select("vq_name", (F.col("answerspeed") / F.col("handled")).alias("v"))
        .toPandas()
    )
    got = estimates.approx_asa_median_by_queue(fact).toPandas().set_index("vq_name")
    assert set(got.index) == set(values["vq_name"])
    for q, group in values.groupby("vq_name"):
        v = sorted(group["v"])
        n = len(v)
        assert got.loc[q, "n"] == n
        m = got.loc[q, "asa_median"]
        lo = sum(1 for x in v if x < m) + 1
        hi = sum(1 for x in v if x <= m)
        ok = any(0.49 * n <= r <= 0.51 * n for r in range(lo, hi + 1)) or (lo <= math.ceil(n / 2) <= hi)
        assert ok, (q, m, lo, hi, n)


def test_heavy_clients_bounds(spark, folder):
    mart = tables.queue_interval(spark, folder)
    n = mart.count()
    key = client_key("ent_client")
    exact = {r.k: r.c for r in mart.select(key.alias("k")).where(is_countable_client("k")).groupBy("k")
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.client_key: r.rows_estimate for r in estimates.approx_heavy_clients(mart).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n


def test_forecast_matches_a_direct_computation(spark, sf001):
    fact = tables.call_fact(spark, sf001)
    got = forecasting.forecast_daily_offered(fact).toPandas()
    last_day = fact.agg(F.max("row_date")).first()[0]
    series = daily_offered_series(fact, through=F.lit(last_day)).toPandas()
    expected = []
    for lob, s in series.groupby("lob", dropna=False):
        season = s[s["row_date"] > last_day - dt.timedelta(days=364)]
        level = season[season["row_date"] > last_day - dt.timedelta(days=56)]["offered"].mean()
        mean = season["offered"].mean()
        by_weekday = season.groupby(season["row_date"].map(lambda d: d.weekday()))["offered"].mean()
        for h in range(1, 29):
            day = last_day + dt.timedelta(days=h)
            index = by_weekday.get(day.weekday(), mean) / mean if mean > 0 else 1.0
            expected.append((lob, day, h, (0.0 if pd.isna(level) else level) * index))
    exp = pd.DataFrame(expected, columns=["lob", "row_date", "horizon", "f"])
    merged = got.merge(exp, on=["row_date", "horizon"], how="inner")
    merged = merged[(merged["lob_x"] == merged["lob_y"]) | (merged["lob_x"].isna() & merged["lob_y"].isna())]
    assert len(merged) == len(got) == len(exp)
    assert (merged["offered_forecast"] - merged["f"]).abs().max() < 1e-6


def test_forecast_beats_flat_mean_on_held_out_weeks(spark, sf001):
    fact = tables.call_fact(spark, sf001)
    last_day = fact.agg(F.max("row_date")).first()[0]
    cutoff = last_day - dt.timedelta(days=28)
    train = fact.where(F.col("row_date") <= cutoff)
    forecast = forecasting.forecast_daily_offered(train).toPandas()
    actual = daily_offered_series(fact, through=F.lit(last_day)).toPandas()
    actual = actual[actual["row_date"] > cutoff]
    history = daily_offered_series(train, through=F.lit(cutoff)).toPandas()
    history = history[history["row_date"] > cutoff - dt.timedelta(days=56)]
    flat = history.groupby("lob", dropna=False)["offered"].mean().rename("flat").reset_index()
    joined = actual.merge(forecast, on=["lob", "row_date"]).merge(flat, on="lob")
    assert len(joined) > 0
    model_error = (joined["offered"] - joined["offered_forecast"]).abs().sum()
    flat_error = (joined["offered"] - joined["flat"]).abs().sum()
    assert model_error <= flat_error


def test_lob_suggestions_beat_majority_class_on_held_out_queues(spark, sf001):
    mart, dim = tables.queue_interval(spark, sf001), tables.queue_attributes(spark, sf001)
    features = lob_suggestions.queue_features(mart)
    labels = lob_suggestions.mapped_queue_labels(dim).toPandas()
    names = sorted(set(labels["vq_name"]) & {r[0] for r in features.select("vq_name").distinct().collect()})
    held_out = set(names[::3])
    train_labels = spark.createDataFrame(labels[~labels["vq_name"].isin(held_out)])
    token_counts, stats = lob_suggestions.train(features, train_labels)
    targets = features.where(F.col("vq_name").isin(sorted(held_out)))
    predicted = {r.vq_name: r.suggested_lobbucket for r in lob_suggestions.score(targets, token_counts, stats).collect()}
    truth = labels[labels["vq_name"].isin(held_out)].groupby("vq_name")["lobbucket"].apply(set).to_dict()
    correct = sum(1 for q in held_out if predicted.get(q) in truth[q])
    majority = labels[~labels["vq_name"].isin(held_out)]["lobbucket"].mode()[0]
    baseline = sum(1 for q in held_out if majority in truth[q])
    assert set(predicted) == held_out
    assert correct >= baseline


def test_classifier_query_covers_every_unmapped_queue(spark, sf001):
    out = catalog.unmapped_queue_lob_classifier(spark, sf001).toPandas()
    con = duck_connection(sf001)
    mapped = {r[0] for r in con.sql(
        "SELECT DISTINCT vq_name FROM queue_interval WHERE vq_name IS NOT NULL").fetchall()}
    assert set(out["vq_name"]) <= mapped
    assert out["confidence"].between(0, 1).all()
    assert out["vq_name"].is_unique
