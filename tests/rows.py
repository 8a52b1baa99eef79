"""Builders of small mart, dimension and fact rows for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from queuemetrics.schemas import FACT_SCHEMA, MART_MEASURES, MART_SCHEMA, MART_STRING_ATTRIBUTES

DIM_SCHEMA = (
    "source_sk long, vq_name string, level_1 string, level_2 string, level_3 string, level_4 string, "
    "row_effective_dt date, row_expiration_dt date, included_in_executive_reporting int, source_system string"
)


def mart_row(**values) -> dict:
    """One interval row: attributes default to 'x', measures to 0, unless given."""
    day = values.get("row_date", dt.date(2021, 3, 1))
    row = {
        "row_date": day,
        "interval_start": dt.datetime.combine(day or dt.date(2021, 3, 1), dt.time(9, 0)),
        "vq_name": "vq_custsrvc_main_001",
        "interaction_type_sk": 1,
        "group_combination_key": 1,
        "loaded_at": dt.datetime.combine(day or dt.date(2021, 3, 1), dt.time(10, 0)),
    }
    row.update({c: "x" for c in MART_STRING_ATTRIBUTES})
    row.update({m: 0 for m in MART_MEASURES})
    row.update(values)
    return row


def mart_frame(spark: SparkSession, rows: list[dict]):
    names = MART_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], MART_SCHEMA)


def dim_frame(spark: SparkSession, rows: list[tuple]):
    """Rows of (vq_name, level_1, level_2, level_3, level_4, effective, expiry, flag)."""
    full = [(i + 1, *r, "routing_a") for i, r in enumerate(rows)]
    return spark.createDataFrame(full, DIM_SCHEMA)


def fact_frame(spark: SparkSession, rows: list[dict]):
    names = FACT_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], FACT_SCHEMA)


OLD = (dt.date(2019, 1, 1), dt.date(2020, 5, 23))
NEW = (dt.date(2020, 5, 24), dt.date(2099, 12, 31))
ALL = (dt.date(2019, 1, 1), dt.date(2099, 12, 31))


def canon(rows) -> list[tuple]:
    """Rows as tuples in a stable order that tolerates NULLs."""
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))
