"""The core rules as SQL functions, for teams that write Spark SQL.

Each is a SQL-bodied temporary function: Spark inlines its body into the
query plan, so it runs like the equivalent built-in expression (no Python).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from .. import config as C

_DEFINITIONS = {
    "modified_abandoned": (
        "abandoned BIGINT, invite BIGINT, row_date DATE",
        "BIGINT",
        f"CASE WHEN row_date >= DATE'{C.ABANDONED_INVITE_SWITCH.isoformat()}' THEN abandoned + invite ELSE abandoned END",
    ),
    "fill_unknown": (
        "value STRING",
        "STRING",
        "CASE WHEN value IS NULL OR value = '' OR value = '-' THEN 'unknown' ELSE value END",
    ),
    "fill_unassigned": (
        "value STRING",
        "STRING",
        "CASE WHEN value = '-' THEN 'unassigned' ELSE value END",
    ),
    "scrub_client_name": (
        "value STRING",
        "STRING",
        "trim(translate(value, char(10) || char(13) || char(9) || char(160), ''))",
    ),
    "resolve_lob": (
        "bucket STRING, sector STRING",
        "STRING",
        "CASE WHEN bucket = 'custservc' THEN coalesce(nullif(sector, '-'), 'unknown') ELSE bucket END",
    ),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the temporary SQL functions in ``spark``; returns their names."""
    for name, (params, returns, body) in _DEFINITIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(_DEFINITIONS)
