"""The SQL functions agree with the Column rules they mirror."""

from __future__ import annotations

import datetime as dt


from queuemetrics.functions import cleansing as cl
from queuemetrics.functions.call_metrics import modified_abandoned
from queuemetrics.functions.sql_functions import register_sql_functions


def test_sql_functions_match_column_rules(spark):
    register_sql_functions(spark)
    # Made-up attribute values covering each missing-value spelling and junk characters.
    rows = [
        (2, 1, dt.date(2022, 7, 1), "-", " Acme\t", "custservc", "-"),
        (2, 1, dt.date(2022, 6, 30), "", "Beta ", "custservc", None),
        (2, None, dt.date(2022, 7, 2), None, None, "specialty", "commercial"),
        (None, 4, dt.date(2022, 6, 1), " -", "-", None, ""),
    ]
    df = spark.createDataFrame(rows, "a long, i long, d date, v string, c string, b string, s string")
    df.createOrReplaceTempView("rule_inputs")
    via_sql = spark.sql(
        "SELECT modified_abandoned(a, i, d), fill_unknown(v), fill_unassigned(v), scrub_client_name(c), resolve_lob(b, s) "
        "FROM rule_inputs"
    ).collect()
    via_columns = df.select(
        modified_abandoned("a", "i", "d"), cl.fill_unknown("v"), cl.fill_unassigned("v"),
        cl.scrub_client_name("c"), cl.resolve_lob("b", "s"),
    ).collect()
    assert [tuple(r) for r in via_sql] == [tuple(r) for r in via_columns]
