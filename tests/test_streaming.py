"""Streaming jobs over a landing folder that grows file by file."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from carbonlake.plans import silver
from carbonlake.queries import core, loads, streams
from carbonlake.sources.landing import (ESTIMATE_RAW_SCHEMA, FACTOR_RAW_SCHEMA, Landing,
                                        read_stream)
from carbonlake.streaming import jobs as sj
from conftest import data_dir

D = data_dir("sf0.001")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


def _split(spark, scratch, name, bounds):
    """Write one landing table as several files, one per landing id range."""
    src = Landing(spark, D).table(name)
    folder = os.path.join(scratch, f"{name}.parquet")
    for i, (lo, hi) in enumerate(bounds):
        part = src.filter((F.col("id") > lo) & (F.col("id") <= hi)).coalesce(1)
        part.write.mode("append").parquet(folder)
    return scratch


def test_silver_factors_stream_restart(spark, scratch):
    bounds = [(0, 150), (150, 320), (320, 10**9)]
    src = Landing(spark, D).factor_raw
    folder = os.path.join(scratch, "factor_raw.parquet")
    wh = loads.workspace(spark, "stream-test")
    landing = Landing(spark, D)
    cp = os.path.join(scratch, "cp")
    # First two files arrive, the stream runs and stops.
    for lo, hi in bounds[:2]:
        src.filter((F.col("id") > lo) & (F.col("id") <= hi)).coalesce(1).write.mode("append").parquet(folder)
    s = read_stream(spark, scratch, "factor_raw", FACTOR_RAW_SCHEMA, max_files_per_trigger=1)
    sj.silver_factors_stream(wh, landing, s, cp).awaitTermination()
    # The last file arrives; the restarted stream resumes from its checkpoint.
    lo, hi = bounds[2]
    src.filter((F.col("id") > lo) & (F.col("id") <= hi)).coalesce(1).write.mode("append").parquet(folder)
    s = read_stream(spark, scratch, "factor_raw", FACTOR_RAW_SCHEMA, max_files_per_trigger=1)
    sj.silver_factors_stream(wh, landing, s, cp).awaitTermination()
    got = wh.table("silver", "emission_factors").select(*silver.FACTOR_COLUMNS)
    assert _rows(got) == _rows(silver.silver_factors(src))


def test_emissions_and_summary_streams_match_batch(spark, scratch):
    bounds = [(0, 100), (100, 300), (300, 10**9)]
    _split(spark, scratch, "factor_raw", bounds)
    _split(spark, scratch, "estimate_raw", [(0, 50), (50, 10**9)])
    wh = loads.workspace(spark, "stream-star")
    landing = Landing(spark, D)
    f = read_stream(spark, scratch, "factor_raw", FACTOR_RAW_SCHEMA, max_files_per_trigger=1)
    e = read_stream(spark, scratch, "estimate_raw", ESTIMATE_RAW_SCHEMA, max_files_per_trigger=1)
    sj.emissions_stream(wh, landing, f, e, os.path.join(scratch, "cp1")).awaitTermination()
    from carbonlake.jobs import stored_star
    assert _rows(stored_star(wh)) == _rows(core.star_join(spark, D))
    sink = os.path.join(scratch, "summary")
    sj.summary_stream(wh, os.path.join(scratch, "cp2"), sink).awaitTermination()
    got = sj.current_summary(spark, sink)
    want = core.co2e_summary(spark, D)
    assert got.count() == want.count()
    diff = got.select("country_name", "sector_name", "year", "emission_factor_name", "co2e_unit",
                      "activity_unit", "record_count", "min_co2e").exceptAll(
        want.select("country_name", "sector_name", "year", "emission_factor_name", "co2e_unit",
                    "activity_unit", "record_count", "min_co2e"))
    assert diff.count() == 0


def test_late_rows_do_not_depend_on_batches(spark, scratch):
    _split(spark, scratch, "factor_raw", [(0, 77), (77, 200), (200, 10**9)])
    _split(spark, scratch, "estimate_raw", [(0, 90), (90, 10**9)])
    f = read_stream(spark, scratch, "factor_raw", FACTOR_RAW_SCHEMA, max_files_per_trigger=1)
    e = read_stream(spark, scratch, "estimate_raw", ESTIMATE_RAW_SCHEMA, max_files_per_trigger=1)
    sink = os.path.join(scratch, "late")
    sj.late_rows_stream(spark, f, e, os.path.join(scratch, "cp"), sink,
                        os.path.join(scratch, "state")).awaitTermination()
    got = spark.read.schema(sj.LATE_SCHEMA).parquet(sink)
    # Brute force over the whole tables in landing order.
    want = []
    for name in ("factor_raw", "estimate_raw"):
        rows = sorted(Landing(spark, D).table(name).select("id", "fetched_at").collect())
        best = None
        for r in rows:
            if best is not None and (best - r["fetched_at"]).total_seconds() > 86400:
                want.append((name, r["id"], int((best - r["fetched_at"]).total_seconds() // 1)))
            best = r["fetched_at"] if best is None else max(best, r["fetched_at"])
    assert sorted((r["source_table"], r["id"], r["lag_seconds"]) for r in got.collect()) == sorted(want)


def test_hourly_counts_equal_batch(spark, scratch):
    _split(spark, scratch, "factor_raw", [(0, 260), (260, 10**9)])
    f = read_stream(spark, scratch, "factor_raw", FACTOR_RAW_SCHEMA, max_files_per_trigger=1)
    sink = os.path.join(scratch, "hourly")
    sj.hourly_fetch_counts_stream(f, os.path.join(scratch, "cp"), sink).awaitTermination()
    got = sj.current_hourly_counts(spark, sink)
    raw = Landing(spark, D).factor_raw
    want = raw.groupBy(F.date_trunc("hour", "fetched_at").alias("window_start"), "sector").agg(
        F.count(F.lit(1)).alias("rows"))
    assert _rows(got.select("window_start", "sector", "rows")) == _rows(want)


def test_replayed_micro_batches_change_nothing(spark):
    # A micro-batch replayed after a failure runs the same function on the
    # same rows again; nothing may be loaded or logged twice.
    landing = Landing(spark, D)
    f = landing.factor_raw.select("id", "sector", F.lit(None).cast("string").alias("activity_id"),
                                  "raw_data", "fetched_at", F.lit("factor").alias("_src"))
    e = landing.estimate_raw.select("id", F.lit(None).cast("string").alias("sector"), "activity_id",
                                    "raw_data", "fetched_at", F.lit("estimate").alias("_src"))
    wh = loads.workspace(spark, "replay-star")
    run = sj.emissions_batch(wh, landing)
    run(f.unionByName(e), 0)
    run(f.unionByName(e), 0)
    log = spark.read.schema(sj.STAR_LOG_SCHEMA).parquet(sj.star_log_path(wh))
    assert log.count() == log.select("source_system_key").distinct().count()
    assert log.count() == wh.table("gold", "emission_factors_fact").count()

    wh2 = loads.workspace(spark, "replay-pages")
    wh2.append("landing", "factor_raw", landing.factor_raw)
    before = wh2.row_count("landing", "factor_raw")
    pages = sj.pages_batch(wh2)
    pages(landing.factor_pages, 0)
    sj.land_runs(wh2, complete_input=True)
    once = wh2.row_count("landing", "factor_raw")
    pages(landing.factor_pages, 0)
    sj.land_runs(wh2, complete_input=True)
    assert wh2.row_count("landing", "factor_raw") == once > before


def _page(run, sector, page, *ids, total):
    import datetime
    import json
    return (run, sector, page, datetime.datetime(2026, 1, run), 200,
            json.dumps({"results": [{"id": i} for i in ids], "total_results": total}))


def test_runs_land_whole_and_in_order(spark):
    frame = lambda *rows: spark.createDataFrame(
        rows, "run_id BIGINT, sector STRING, page INT, fetched_at TIMESTAMP, status INT, body STRING")
    wh = loads.workspace(spark, "late-sector")
    landed = lambda: [json_id for (json_id,) in wh.table("landing", "factor_raw").orderBy("id")
                      .selectExpr("get_json_object(raw_data, '$.id')").collect()]
    pages = sj.pages_batch(wh)
    pages(frame(_page(1, "A", 1, "a", total=1)), 0)
    pages(frame(_page(1, "B", 1, "b", total=2)), 1)          # a late sector, not whole yet
    pages(frame(_page(2, "A", 1, "c", total=1)), 2)
    pages(frame(_page(3, "A", 1, "f", total=1)), 3)
    assert landed() == []                                    # run 2 waits for run 1
    pages(frame(_page(1, "B", 2, "d", total=2)), 4)
    assert landed() == ["a", "b", "d", "c"]
    pages(frame(_page(1, "B", 2, "d", total=2)), 4)          # replayed
    pages(frame(_page(4, "A", 2, "g", total=2), _page(5, "A", 1, "h", total=1)), 5)
    sj.land_runs(wh, complete_input=True)                    # page 1 of run 4 never came
    assert landed() == ["a", "b", "d", "c", "f", "h"]
    with pytest.raises(sj.LatePageError):
        pages(frame(_page(1, "C", 1, "e", total=1)), 6)


def test_unfinished_run_after_an_empty_one_is_landed(spark):
    wh = loads.workspace(spark, "restart")
    frame = spark.createDataFrame(
        [_page(1, "A", 1, total=0), _page(2, "A", 1, "x", total=1)],
        "run_id BIGINT, sector STRING, page INT, fetched_at TIMESTAMP, status INT, body STRING")
    staged, runs = sj._landing_paths(wh)
    frame.write.partitionBy("run_id").mode("append").parquet(staged)
    # Both runs were recorded, and the job stopped before run 2 was appended.
    spark.createDataFrame([(2, 0), (1, 0)], sj.RUNS_SCHEMA).write.mode("append").parquet(runs)
    sj.land_runs(wh)
    assert wh.row_count("landing", "factor_raw") == 1


def test_repeated_keys_survive_streams_of_a_new_session(spark, scratch):
    """The last value of a repeated key counts, whatever the session's settings."""
    fresh = spark.newSession()
    rows = [(1, None, '{"id":"dup","name":"a","name":"b"}'),
            (2, None, '{"emission_factor":{"id":"dup","region":"FR","region":"DE"},"co2e":1,"co2e":2}')]
    for name, row in zip(("factor_raw", "estimate_raw"), rows):
        extra = "sector" if name == "factor_raw" else "activity_id"
        fresh.createDataFrame([row], f"id BIGINT, {extra} STRING, raw_data STRING").selectExpr(
            "*", "TIMESTAMP '2026-01-01' AS fetched_at").write.parquet(f"{scratch}/{name}.parquet")
    factors = streams.stream_silver_factors(fresh, scratch).collect()
    estimates = streams.stream_silver_estimates(fresh, scratch).collect()
    assert [(r["id"], r["name"]) for r in factors] == [("dup", "b")]
    assert [(r["id"], r["region"], r["co2e"]) for r in estimates] == [("dup", "DE", 2)]


# Payloads made up for the test.
FACTOR = '{"id": "a", "name": "Grid", "sector": "Energy", "region": "DE", "year": 2024, "factor": 0.5}'
ESTIMATE = ('{"co2e": 2, "co2e_unit": "kg", "emission_factor": {"id": "a", "region": "DE", "year": 2024}, '
            '"activity_data": {"activity_value": 4, "activity_unit": "kWh"}}')


@pytest.mark.parametrize("query", [streams.stream_emissions_fact, streams.stream_co2e_summary])
def test_streamed_payloads_are_not_held_in_memory(spark, scratch, monkeypatch, query):
    for name, row, schema in (("factor_raw", (1, "Energy", FACTOR, None), FACTOR_RAW_SCHEMA),
                              ("estimate_raw", (1, None, ESTIMATE, None), ESTIMATE_RAW_SCHEMA),
                              ("country_codes", ("DE", "Germany"), "code STRING, name STRING")):
        spark.createDataFrame([row], schema).write.parquet(f"{scratch}/{name}.parquet")
    held, persist = [], DataFrame.persist

    def noted(df, *level):
        held.append(df.columns)
        return persist(df, *level)

    monkeypatch.setattr(DataFrame, "persist", noted)
    assert query(spark, scratch).count() == 1
    assert held and not [columns for columns in held if "raw_data" in columns]
