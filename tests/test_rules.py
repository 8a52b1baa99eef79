"""Hand-computed cases for every cleansing, LOB and metric rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from queuemetrics.config import RunWindow
from queuemetrics.functions import cleansing as cl
from queuemetrics.functions.call_metrics import Regime
from queuemetrics.operators import dimension as dimops
from queuemetrics.operators.fact import build_call_fact, distinct_fact_rows, scrub_fact_clients
from queuemetrics.operators.rollup import rollup_intervals

from rows import ALL, NEW, OLD, dim_frame, mart_frame, mart_row


def one_column(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_fill_unknown_spellings(spark):
    got = one_column(spark, [None, "", "-", " -", "Abc ", "unknown"], cl.fill_unknown)
    assert got == ["unknown", "unknown", "unknown", " -", "Abc ", "unknown"]


def test_fill_unassigned_only_exact_dash(spark):
    got = one_column(spark, [None, "", "-", " -", "Acme"], cl.fill_unassigned)
    assert got == [None, "", "unassigned", " -", "Acme"]


def test_decode_constituent_codes(spark):
    values = ["PH", "ph", "Pharmacist", "rx", "mm", "pb", "pv", "en", "ms", "ba", "na", "ep", "rp", "nm", "fc", "hs",
              "Mm ", "zz", "-", "", None]
    got = one_column(spark, values, cl.decode_constituent)
    assert got == ["pharmacy", "pharmacy", "pharmacy", "pharmacy", "member", "platinum broker", "provider",
                   "enrollee", "manager/supervisor", "administrator", "unknown/other", "employee", "representative",
                   "notamember", "facility/ancillary", "hospital", "Mm ", "zz", "unknown", "unknown", "unknown"]


def test_decode_subfunction_alias(spark):
    got = one_column(spark, ["benefitseligibility", "BenefitsEligibility", "claims", "-", None], cl.decode_subfunction)
    assert got == ["benefitsandeligibility", "benefitsandeligibility", "claims", "unknown", "unknown"]


def test_scrub_client_name(spark):
    # Made-up client names carrying control characters and no-break spaces.
    got = one_column(spark, [" Beta\t", "Gam\u00a0ma\r\n", " -", "a  b", None], cl.scrub_client_name)
    assert got == ["Beta", "Gamma", "-", "a  b", None]


@pytest.mark.parametrize(
    "name, function, expected",
    [
        ("vq_pharmhelpdesk_001", "f", "pharmhelpdesk"),
        ("vq_PriorAuthMember_001", "f", "priorauthmember"),
        ("vq_priorauth_001", "f", "priorauth"),
        ("vq_specialty", "raw", "raw"),
        ("vq", "-", "-"),
        ("abcd", None, None),
        (None, "", ""),
        ("x_custsrvc_consultpharm_12345", "f", "consultpharm"),
    ],
)
def test_function_from_queue_name(spark, name, function, expected):
    df = spark.createDataFrame([(name, function)], "n string, f string")
    assert df.select(cl.function_from_queue_name("n", "f")).first()[0] == expected


def test_resolve_lob_and_segment(spark):
    rows = [("custservc", "commercial"), ("custservc", "-"), ("custservc", None), ("custservc", ""),
            ("specialty", "commercial"), (None, "commercial")]
    df = spark.createDataFrame(rows, "b string, s string")
    got = df.select(cl.resolve_lob("b", "s"), cl.callcenter_segment("b")).collect()
    assert [tuple(r) for r in got] == [
        ("commercial", "custsrvc"), ("unknown", "custsrvc"), ("unknown", "custsrvc"), ("", "custsrvc"),
        ("specialty", None), (None, None),
    ]


DIM_CASES = [
    # (vq_name, level_1, level_2, level_3, level_4, validity, flag, expected bucket or "absent")
    ("vq_custsrvc_001", "rx hdp customer service", "x", "x", "x", OLD, 1, "custservc"),
    ("vq_custsrvc_001", "rx pbm customer service", "x", "x", "x", NEW, 1, "custservc"),
    ("vq_consultpharm_001", "rx hdp customer service", "consulting rx", "x", "x", OLD, 1, "pharmacy consultants"),
    ("vq_consultpharm_001", "rx hdp customer service", "consulting pharmacist", "rph", "x", NEW, 1, "pharmacy consultants"),
    ("vq_PriorAuth_001", "Rx Prior Authorization", "x", "x", "x", ALL, 1, "prior authorization"),
    ("vq_pharmhelpdesk_001", "rx pharmacy help desk", "x", "x", "x", OLD, 1, "pharmacy help desk"),
    ("vq_pharmhelpdesk_001", "rx pbm pharmacy help desk", "x", "x", "x", NEW, 1, "pharmacy help desk"),
    ("vq_specialty_001", "rx specialty", "x", "x", "x", OLD, 1, "specialty"),
    ("vq_specialty_001", "RX SPECIALTY", "x", "x", "x", NEW, 1, "specialty"),
    ("vq_nulls_001", "rx hdp customer service", None, "x", "x", OLD, 1, None),
    ("vq_nulls_001", "rx hdp customer service", "assist & consult", None, "x", NEW, 1, "custservc"),
    ("vq_esc_002", "rx hdp customer service", "assist & consult", "x", "x", NEW, 1, "assist & escalation"),
    ("vq_esc_003", "rx hdp customer service", "assist & escalation", "escalation", "x", NEW, 1, "assist & escalation"),
    ("vq_esc_004", "rx hdp customer service", "x", "assist & escalation", "assist", NEW, 1, "assist & escalation"),
    ("vq_esc_005", "rx pharmacy customer service", "assist & escalation", "assist_domestic", "x", NEW, 1, "assist & escalation"),
    ("vq_homedelivery_001", "rx home delivery pharmacy", "x", "capital rx", "x", NEW, 1, "home delivery pharmacy"),
    ("vq_homedelivery_002", "rx home delivery pharmacy", "x", "x", "x", NEW, 1, None),
    ("vq_priorauthmember_001", "rx prior auth member", "x", "x", "x", NEW, 1, "custservc"),
    ("vq_pbmpam_001", "rx pbm prior auth member", "x", "x", "x", NEW, 1, "custservc"),
    ("vq_assist_001", "rx specialty", "x", "x", "x", ALL, 1, "absent"),
    ("vq_hidden_001", "rx specialty", "x", "x", "x", ALL, 0, "absent"),
    ("vq_space_001", " rx specialty", "x", "x", "x", ALL, 1, "absent"),
    ("vq_medical_001", "medical", "x", "x", "x", ALL, 1, "absent"),
    ("vq_nullflag_001", "rx specialty", "x", "x", "x", ALL, None, "absent"),
    ("vq_nulldate_001", "rx specialty", "x", "x", "x", (None, dt.date(2099, 12, 31)), 1, "absent"),
]


def test_lob_map_rules(spark):
    dim = dim_frame(spark, [(n, l1, l2, l3, l4, v[0], v[1], f) for n, l1, l2, l3, l4, v, f, _ in DIM_CASES])
    got = {(r.vq_name, r.business_org_name, r.level_2, r.level_3, r.startdate): r.lobbucket
           for r in dimops.build_lob_map(dim).collect()}
    for n, l1, l2, l3, l4, v, f, expected in DIM_CASES:
        key = (n, l1, l2, l3, v[0])
        if expected == "absent":
            assert key not in got, n
        else:
            assert got[key] == expected, (n, l1)


def test_lob_map_merges_versions_differing_only_in_level_4(spark):
    rows = [("vq_esc_004", "rx hdp customer service", "x", "assist & escalation", lvl4, *NEW, 1)
            for lvl4 in ("assist", "escalation")]
    assert dimops.build_lob_map(dim_frame(spark, rows)).count() == 1


def test_queue_exceptions_follow_run_start(spark):
    rows = [
        ("vq_XFR_001", "rx specialty", "x", "x", "x", *ALL, 1),
        ("vq_xfr_002", "rx specialty", "x", "x", "x", dt.date(2019, 1, 1), dt.date(2019, 12, 31), 1),
        ("vq_xfr_003", "medical", "x", "x", "x", *ALL, 1),
        ("vq_xfr_004", "rx specialty", "x", "x", "x", dt.date(2019, 1, 1), None, 1),
        ("vq_XFR_001", "rx specialty", "x", "x", "x", *ALL, 1),
    ]
    dim = dim_frame(spark, rows)
    in_2019 = sorted(r[0] for r in dimops.queue_exceptions(dim, dt.date(2019, 6, 1)).collect())
    in_2020 = sorted(r[0] for r in dimops.queue_exceptions(dim, dt.date(2020, 1, 1)).collect())
    assert in_2019 == ["vq_XFR_001", "vq_XFR_001", "vq_xfr_002"]
    assert in_2020 == ["vq_XFR_001", "vq_XFR_001"]


def rollup_of(spark, rows, start=dt.date(2019, 1, 1), end=dt.date(2030, 1, 1)):
    return rollup_intervals(mart_frame(spark, rows), start, end)


def test_regimes_and_abandoned_switch(spark):
    rows = [mart_row(row_date=d, accepted=5, abandoned=2, abandoned_invite=1, entered=10, abandoned_short=3,
                     consult_accepted=1, consult_abandoned=1, consult_abandoned_invite=4, consult_entered=2,
                     consult_abandoned_short=1, engage_time=100, consult_rcv_warm_engage_time=7)
            for d in (dt.date(2022, 6, 30), dt.date(2022, 7, 1))]
    rollup = rollup_of(spark, rows)
    new = Regime.for_window(RunWindow(dt.date(2020, 1, 1), dt.date(2022, 7, 3)))
    old = Regime.for_window(RunWindow(dt.date(2019, 12, 31), dt.date(2022, 7, 3)))
    got = {r.row_date: r for r in rollup.select(
        "row_date",
        new.offered().alias("new_offered"), new.offered_with_consult().alias("new_wc"),
        old.offered().alias("old_offered"), old.offered_with_consult().alias("old_wc"),
        new.talktime().alias("new_talk"), old.talktime().alias("old_talk"),
        new.abn("abandoned", "abandoned_invite").alias("abn"),
    ).collect()}
    before, on = got[dt.date(2022, 6, 30)], got[dt.date(2022, 7, 1)]
    assert (before.new_offered, on.new_offered) == (7, 8)
    assert (before.new_wc, on.new_wc) == (9, 14)
    assert (before.old_offered, before.old_wc) == (7, 8)
    assert (before.abn, on.abn) == (2, 3)
    assert (before.new_talk, before.old_talk) == (107, 100)


def test_null_measures_propagate(spark):
    rows = [mart_row(consult_rcv_warm_hold_time=None, hold_time=5, accepted=None)]
    rollup = rollup_of(spark, rows)
    new = Regime.for_window(RunWindow(dt.date(2020, 1, 1), dt.date(2022, 7, 3)))
    old = Regime.for_window(RunWindow(dt.date(2019, 12, 1), dt.date(2022, 7, 3)))
    r = rollup.select(new.holdtime().alias("h_new"), old.holdtime().alias("h_old"),
                      new.handle_times()["aht_numerator"].alias("aht"), new.offered().alias("off")).first()
    assert (r.h_new, r.h_old, r.aht, r.off) == (None, 5, None, None)


def _fact_for(spark, mart_rows, dim_rows, window):
    return build_call_fact(mart_frame(spark, mart_rows), dim_frame(spark, dim_rows), window)


SPECIALTY = [("vq_specialty_001", "rx specialty", "x", "x", "x", *ALL, 1)]
WINDOW = RunWindow(dt.date(2020, 1, 1), dt.date(2022, 7, 3))


def test_case_insensitive_distinct_keeps_smallest_spelling(spark):
    rows = [mart_row(vq_name="vq_specialty_001", ent_client=c, accepted=1, media_name=m)
            for c, m in (("Acme", "voice"), ("ACME", "chat"))]
    fact = _fact_for(spark, rows, SPECIALTY, WINDOW).collect()
    assert len(fact) == 1 and fact[0].ent_client == "ACME" and fact[0].offered == 1


def test_scrub_runs_after_distinct(spark):
    # Made-up client spellings that only differ by a trailing tab.
    rows = [mart_row(vq_name="vq_specialty_001", ent_client=c, accepted=1, media_name=m)
            for c, m in (("Acme", "voice"), ("Acme\t", "chat"), (" -", "web"))]
    fact = _fact_for(spark, rows, SPECIALTY, WINDOW).collect()
    assert sorted(r.ent_client for r in fact) == ["-", "Acme", "Acme"]


def test_hidden_keys_merge_equal_rows(spark):
    rows = [mart_row(vq_name="vq_specialty_001", accepted=1, group_combination_key=k) for k in (1, 2)]
    fact = _fact_for(spark, rows, SPECIALTY, WINDOW).collect()
    assert len(fact) == 1 and fact[0].offered == 1


def test_queue_filters_and_lob(spark):
    dim = SPECIALTY + [
        ("vq_xfr_002", "rx specialty", "x", "x", "x", *ALL, 1),
        ("vq_xf_001", "rx specialty", "x", "x", "x", *ALL, 1),
        ("vq_expired_001", "rx specialty", "x", "x", "x", dt.date(2019, 1, 1), None, 1),
    ]
    names = ["vq_specialty_001", "vq_xfr_002", "vq_xf_001", "vq_SharedIVR_001", "vq_unknown_001", "vq_expired_001", None]
    rows = [mart_row(vq_name=n, accepted=1) for n in names] + [mart_row(vq_name="vq_specialty_001", accepted=0, media_name="zero")]
    got = {r.vq_name: r.lob for r in _fact_for(spark, rows, dim, WINDOW).collect()}
    assert got == {"vq_specialty_001": "specialty", "vq_xfr_002": "specialty", "vq_unknown_001": None, "vq_expired_001": None}


def test_overlapping_versions_fan_out(spark):
    dim = [("vq_overlap_001", "rx specialty", "x", "x", "x", *ALL, 1),
           ("vq_overlap_001", "rx pbm pharmacy help desk", "x", "x", "x", *NEW, 1)]
    rows = [mart_row(vq_name="vq_overlap_001", accepted=2)]
    got = sorted(r.lob for r in _fact_for(spark, rows, dim, WINDOW).collect())
    assert got == ["pharmacy help desk", "specialty"]


def test_freshness_stamp_is_whole_mart(spark):
    rows = [mart_row(vq_name="vq_specialty_001", accepted=1), mart_row(row_date=dt.date(2023, 1, 5), accepted=1),
            mart_row(row_date=None, accepted=1)]
    fact = _fact_for(spark, rows, SPECIALTY, WINDOW).collect()
    assert {r.skilldatalastupdatedate for r in fact} == {dt.date(2023, 1, 5)}


def test_distinct_and_scrub_are_separate_steps(spark):
    df = spark.createDataFrame([("A", "x"), ("a", "x"), ("b", "y")], "vq_name string, other string")
    out = distinct_fact_rows(df, ignore_case=("vq_name",)).orderBy("other").collect()
    assert [tuple(r) for r in out] == [("A", "x"), ("b", "y")]
    fact = spark.createDataFrame([(" a\t", "b ")], "ent_client string, or_ent_client string")
    assert tuple(scrub_fact_clients(fact).first()) == ("a", "b")


def test_rows_that_differ_only_in_where_a_value_stands_are_kept(spark):
    df = spark.createDataFrame([("a", None, 1), (None, "a", 1), (None, "A", 1), (None, None, None), (None, None, None)],
                               "vq_name string, other string, n long")
    assert distinct_fact_rows(df, ignore_case=("vq_name",)).count() == 4
    assert distinct_fact_rows(df, ignore_case=("vq_name", "other")).count() == 3
