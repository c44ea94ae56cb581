"""Spark queries against their DuckDB statements over the raw tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck, duck_rows, spark_rows
from laborcost.plans import queries as q
from laborcost.plans.sql import BUILT_TABLES, BY_QUERY

CASES = sorted(BY_QUERY.items())
BUILT = sorted(BUILT_TABLES.items())


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_query_matches_sql(spark, request, folder, name, statement):
    base = request.getfixturevalue(folder)
    got = spark_rows(getattr(q, name)(spark, base))
    want = duck_rows(duck(base), statement)
    assert_same_rows(got, want)


@pytest.mark.parametrize("name,statement", BUILT, ids=[c[0] for c in BUILT])
def test_written_table_matches_sql(spark, small, name, statement):
    got = spark_rows(getattr(q, name)(spark, small))
    assert_same_rows(got, duck_rows(duck(small), statement))
