"""Queries against independent DuckDB SQL on the small and odd-row tables."""

import pytest

from carbonlake.queries import analytics, audits, core, coverage, history, landing, loads
from carbonlake.queries.duckdb_sql import DUCKDB_SQL
from conftest import data_dir
from comparing import diff_rows, duckdb_rows, spark_rows

MODULES = (core, loads, audits, analytics, landing, coverage, history)


def query_function(name):
    for m in MODULES:
        f = getattr(m, name, None)
        if callable(f):
            return f
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
def test_query_matches_duckdb(spark, name, folder):
    d = data_dir(folder)
    cols, got = spark_rows(query_function(name)(spark, d))
    ref_cols, want = duckdb_rows(DUCKDB_SQL[name], d)
    assert cols == ref_cols
    assert diff_rows(got, want) == []
