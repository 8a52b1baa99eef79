"""Reference SQL for the named queries, kept as ``.sql`` files beside this module.

Each file states what its query returns as plain SQL over the raw tables
(registered as views under their table names). The test suite runs them with
DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_sql_names()}
