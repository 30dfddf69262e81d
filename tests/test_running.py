"""Sums and counts kept by each load against a computation from all rows."""

import pytest
from pyspark.sql import functions as F

from carbonlake import jobs
from carbonlake.plans import reports
from carbonlake.queries import loads, running
from carbonlake.queries.duckdb_sql import DUCKDB_SQL
from carbonlake.sources.landing import Landing
from comparing import diff_rows, duckdb_rows, spark_rows
from conftest import data_dir

SAME = {"running_key_check": "unique_key_check", "running_orphan_check": "foreign_key_check",
        "running_co2e_summary": "co2e_summary"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", SAME)
def test_several_loads_equal_one_check_of_all_rows(spark, name, folder):
    d = data_dir(folder)
    cols, got = spark_rows(getattr(running, name)(spark, d))
    ref_cols, want = duckdb_rows(DUCKDB_SQL[SAME[name]], d)
    assert cols == ref_cols and diff_rows(got, want) == []


def test_counted_rows_are_not_read_again(spark):
    wh, landing = loads.workspace(spark, "counted"), Landing(spark, data_dir("sf0.001"))
    running.count_new_keys(wh, landing)
    before = wh.table("running", "key_counts").agg(F.sum("occurrences")).first()[0]
    running.count_new_keys(wh, landing)
    assert wh.table("running", "key_counts").agg(F.sum("occurrences")).first()[0] == before > 0


def _view(wh):
    return spark_rows(wh.view().select(*reports.SUMMARY_COLUMNS))[1]


def test_view_is_right_whatever_part_of_the_summary_is_stored(spark):
    wh, landing = loads.workspace(spark, "parts"), Landing(spark, data_dir("sf0.001"))
    jobs.run_silver(wh, landing)
    for step in (jobs.load_region_dim, jobs.load_year_dim, jobs.load_sector_dim, jobs.load_emissions_fact):
        step(wh)
    parts = lambda: wh.table("running", "summary_parts").agg(F.sum("fact_rows")).first()[0]
    want = spark_rows(reports.co2e_summary(jobs.stored_star(wh)))[1]
    assert parts() is None and want and diff_rows(_view(wh), want) == []
    for _ in range(2):
        wh.summarise_new_facts()
        assert parts() == wh.row_count("gold", "emission_factors_fact")
        assert diff_rows(_view(wh), want) == []
    wh.truncate("gold")
    assert parts() is None and _view(wh) == []
    jobs.run_gold(wh)
    assert parts() and diff_rows(_view(wh), want) == []
