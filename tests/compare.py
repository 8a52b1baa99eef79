"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TABLES = ("queue_interval", "queue_attributes", "vq_call_fact", "refresh_requests")

_SPARK_TO_DUCK = {
    T.StringType: "VARCHAR",
    T.LongType: "BIGINT",
    T.IntegerType: "INTEGER",
    T.DateType: "DATE",
    T.DoubleType: "DOUBLE",
    T.BooleanType: "BOOLEAN",
    T.TimestampNTZType: "TIMESTAMP",
}


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, [str(t) for t in rel.types], [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df: DataFrame, con, sql: str, float_tol: float = 1e-6) -> None:
    cols, types, expected = duck_rows(con, sql)
    assert df.columns == cols, f"columns differ:\n spark {df.columns}\n duck  {cols}"
    spark_types = [_SPARK_TO_DUCK.get(type(f.dataType), f.dataType.simpleString()) for f in df.schema.fields]
    assert spark_types == types, f"types differ:\n spark {spark_types}\n duck  {types}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if Counter(got) == Counter(expected):
        return
    got_sorted, exp_sorted = sorted(got, key=_key), sorted(expected, key=_key)
    for a, b in zip(got_sorted, exp_sorted):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), f"value differs: {a} vs {b}"
            else:
                assert x == y, f"row differs:\n spark {a}\n duck  {b}"
