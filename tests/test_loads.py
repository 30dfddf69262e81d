"""Warehouse loads: reruns, restarts, incremental laws, truncate and reset."""

import datetime as dt

from pyspark.sql import functions as F

from carbonlake import jobs
from carbonlake.functions.lineage import DEFAULT_SYSTEM_CODE
from carbonlake.plans import gold
from carbonlake.queries import audits, core, loads
from carbonlake.sources.landing import Landing
from conftest import data_dir

D = data_dir("sf0.001")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_changes_nothing(spark):
    wh = loads.workspace(spark, "rerun")
    landing = Landing(spark, D)
    first = jobs.run_silver(wh, landing) + jobs.run_gold(wh)
    before = {t: _rows(wh.table("gold", t).drop("created", "modified")) for t in gold_tables()}
    second = jobs.run_silver(wh, landing) + jobs.run_gold(wh)
    assert all(r.rows_inserted > 0 for r in first)
    assert [r.rows_inserted for r in second] == [0] * 7
    after = {t: _rows(wh.table("gold", t).drop("created", "modified")) for t in gold_tables()}
    assert before == after
    assert wh.table("gold", "sector_dim").filter(F.col("sector_name").isNull()).count() <= 1


def gold_tables():
    return ["region_dim", "year_dim", "sector_dim", "emission_factors_fact"]


def test_restart_after_any_step_equals_clean_run(spark):
    clean = _rows(core.star_join(spark, D))
    for k in (1, 3, 5, 7):
        got = loads.restart_after_stop(spark, D, k=k)
        assert _rows(got) == clean
        assert got.groupBy("source_system_key").count().filter("count > 1").count() == 0


def test_insert_if_absent_law(spark):
    one_shot = _rows(loads.silver_factors(spark, D))
    for cutoff in (0, 150, 400):
        got = loads.insert_if_absent(spark, D, cutoff_id=cutoff)
        assert _rows(got.drop("loaded")) == one_shot
        stored = got.filter(F.col("loaded") == "existing").count()
        assert (stored == 0) == (cutoff == 0)


def test_silver_estimates_incremental_law(spark):
    one_shot = _rows(loads.silver_estimates(spark, D))
    got = loads.silver_estimates_incremental(spark, D, cutoff_id=100)
    assert _rows(got.drop("loaded")) == one_shot


def test_fact_incremental_law(spark):
    one_shot = _rows(core.star_join(spark, D))
    got = loads.fact_incremental_load(spark, D, cutoff_id=200)
    assert _rows(got.drop("batch")) == one_shot
    assert set(r["batch"] for r in got.select("batch").distinct().collect()) == {"existing", "new"}


def test_fact_ids_unique(spark):
    fact = loads.emissions_fact(spark, D)
    assert fact.select("emission_factors_fact_id").distinct().count() == fact.count()


def test_truncate_then_reload_gives_same_ids(spark):
    wh = loads.workspace(spark, "truncate")
    landing = Landing(spark, D)
    jobs.run_silver(wh, landing)
    jobs.run_gold(wh)
    before = _rows(wh.table("gold", "region_dim").drop("created", "modified"))
    wh.truncate("gold")
    assert all(wh.row_count("gold", t) == 0 for t in gold_tables())
    assert wh.row_count("silver", "emission_factors") > 0
    jobs.run_gold(wh)
    assert _rows(wh.table("gold", "region_dim").drop("created", "modified")) == before


def test_reset_gold_keeps_view_readable(spark):
    got = {(r["layer"], r["table_name"]): r for r in loads.reset_layer(spark, D, layer="gold").collect()}
    assert all(r["view_ok"] for r in got.values())
    assert got[("gold", "emission_factors_fact")]["row_count"] == 0
    assert got[("silver", "emission_factors")]["row_count"] > 0


def test_region_dim_incremental_keeps_stored_rows(spark):
    got = loads.region_dim_incremental(spark, D)
    stored = Landing(spark, D).region_keys.select(*gold.REGION_DIM_COLUMNS)
    old = got.filter(~F.col("is_new")).select(*gold.REGION_DIM_COLUMNS)
    assert _rows(old) == _rows(stored)
    new = got.filter("is_new").orderBy("region_code").collect()
    top = stored.agg(F.max("region_dim_id")).first()[0]
    assert [r["region_dim_id"] for r in new] == list(range(top + 1, top + 1 + len(new)))


def test_silver_run_report(spark):
    rows = {r["table_name"]: r for r in loads.silver_run(spark, D).collect()}
    assert rows["regions"]["rows_rejected"] == 0
    assert rows["emission_factors"]["rows_inserted"] == loads.silver_factors(spark, D).count()


def test_day_by_day_replay_matches_one_aggregation(spark):
    # Made-up landing rows over three days; record "a" lands late on day 1
    # with a higher landing id than its day-2 copy.
    rows = [
        (1, None, '{"id": "a", "name": "a-day2"}', dt.datetime(2026, 1, 2, 9)),
        (2, None, '{"id": "b", "name": "b-day1"}', dt.datetime(2026, 1, 1, 9)),
        (3, None, '{"id": "a", "name": "a-day1"}', dt.datetime(2026, 1, 1, 23)),
        (4, None, '{"id": "c", "year": "bad"}', dt.datetime(2026, 1, 1, 1)),
        (5, None, '{"id": "c", "name": "c-day3"}', dt.datetime(2026, 1, 3, 1)),
    ]
    fr = spark.createDataFrame(rows, "id BIGINT, sector STRING, raw_data STRING, fetched_at TIMESTAMP")
    landing = Landing(spark, D).with_tables(factor_raw=fr)
    wh = loads.workspace(spark, "replay")
    jobs.replay_by_day(wh, landing)
    stored = dict(wh.table("silver", "emission_factors").select("id", "name").collect())
    assert stored == {"a": "a-day1", "b": "b-day1", "c": "c-day3"}
    fr.write.mode("overwrite").parquet(f"{wh.root}/input/factor_raw.parquet")
    got = {r["id"]: (r["landing_id"], r["changed_vs_one_shot"])
           for r in audits.daily_replay(spark, f"{wh.root}/input").collect()}
    assert got == {"a": (3, True), "b": (2, False), "c": (5, False)}


def test_end_to_end_refresh_equals_report_over_enlarged_landing(spark):
    from carbonlake.model import EmissionsModel
    from carbonlake.plans import reports
    from carbonlake.queries import landing as lq
    landing = Landing(spark, D)
    factors = landing.factor_raw.unionByName(lq.bronze_factor_ingest(spark, D))
    estimates = landing.estimate_raw.unionByName(lq.bronze_estimate_ingest(spark, D))
    model = EmissionsModel(landing.with_tables(factor_raw=factors, estimate_raw=estimates))
    want = reports.country_report(model.summary)
    got = lq.end_to_end_refresh(spark, D)
    assert sorted((r[0], round(r[1], 9)) for r in got.collect()) == \
        sorted((r[0], round(r[1], 9)) for r in want.collect())


def test_strict_mode_fails_on_first_refused_row(spark):
    import pytest
    # Made-up landing rows: the second payload is truncated on purpose.
    rows = [(1, None, '{"id": "a"}', dt.datetime(2026, 1, 1)),
            (2, None, '{"id": "b", ', dt.datetime(2026, 1, 1))]
    fr = spark.createDataFrame(rows, "id BIGINT, sector STRING, raw_data STRING, fetched_at TIMESTAMP")
    landing = Landing(spark, D).with_tables(factor_raw=fr)
    wh = loads.workspace(spark, "strict")
    with pytest.raises(Exception, match="rejected factor_raw row 2"):
        jobs.load_silver_factors(wh, landing, strict=True)
    assert wh.row_count("silver", "emission_factors") == 0
    jobs.load_silver_factors(wh, landing)
    assert wh.row_count("silver", "emission_factors") == 1
    assert [tuple(r) for r in wh.table("quarantine", "rejected_records")
            .select("source_table", "id", "reason").collect()] == [("factor_raw", 2, "invalid_json")]


def test_fact_loads_read_new_and_waiting_estimates_only(spark):
    at = dt.datetime(2026, 1, 1)
    factor = lambda i, k: (i, None, f'{{"id": "{k}", "region": "DE", "sector": "S", "year": 2020}}', at)
    estimate = lambda i, k: (i, None, f'{{"emission_factor": {{"id": "{k}", "region": "DE", '
                                      f'"year": 2020}}, "co2e": {i}}}', at)
    raw = lambda rows, extra: spark.createDataFrame(
        rows, f"id BIGINT, {extra} STRING, raw_data STRING, fetched_at TIMESTAMP")
    wh = loads.workspace(spark, "waiting")

    def load(factors, estimates):
        landing = Landing(spark, D).with_tables(factor_raw=raw(factors, "sector"),
                                                estimate_raw=raw(estimates, "activity_id"))
        jobs.run_silver(wh, landing)
        jobs.run_gold(wh)
        read = wh.waiting.candidates(wh.table("silver", "estimates"), DEFAULT_SYSTEM_CODE)
        stored = wh.table("gold", "emission_factors_fact").select("source_system_key")
        return (sorted(r["id"] for r in read.select("id").collect()),
                sorted(r[0].split(".")[1] for r in stored.collect()))

    assert load([factor(1, "a")], [estimate(1, "a"), estimate(2, "b")]) == (["b"], ["a"])
    assert load([], [estimate(3, "c")]) == (["b", "c"], ["a"])
    assert load([factor(2, "b")], []) == (["c"], ["a", "b"])
    assert load([], []) == (["c"], ["a", "b"])
    wh.truncate("gold")
    assert load([], []) == (["c"], ["a", "b"])
