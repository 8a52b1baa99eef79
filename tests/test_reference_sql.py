"""Every named query that has reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from compare import assert_same, duck_connection
from queuemetrics.plans import catalog
from queuemetrics.plans.reference_sql import reference_sql, reference_sql_names


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck_connection(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_connection(odd)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf001, duck_sf001, name):
    df = getattr(catalog, name)(spark, sf001)
    assert_same(df, duck_sf001, reference_sql(name))


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, name):
    df = getattr(catalog, name)(spark, odd)
    assert_same(df, duck_odd, reference_sql(name))
