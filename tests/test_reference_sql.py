"""Every report with reference SQL returns exactly the rows the SQL states."""

import pytest

import frames
from heldout.plans import queries
from heldout.plans.reference_sql import REFERENCE_SQL


def query_function(name):
    return getattr(queries, f"{name}_query", None) or getattr(queries, name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, small_dir, name):
    df = query_function(name)(spark, small_dir)
    spark_rows = [tuple(r) for r in df.collect()]
    sql_rows = frames.duckdb_rows(small_dir, REFERENCE_SQL[name], df.columns)
    assert frames.diff(spark_rows, sql_rows) == ""
