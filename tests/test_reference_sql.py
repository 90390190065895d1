"""Every job that has reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from boxoffice.sql import oracle_queries, query_function

from .compare import diff, duck, spark_rows, sql_rows

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, name):
    df = query_function(name)(spark, sf001)
    got = spark_rows(df)
    want = sql_rows(duck(sf001), oracle_queries()[name], df.columns)
    assert got == want, diff(got, want)
