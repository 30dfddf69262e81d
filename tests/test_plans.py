"""Shape of the physical plans of the main jobs."""

import contextlib
import io

from pyspark.sql import functions as F

from carbonlake.session import new_workspace
from carbonlake.warehouse import Warehouse
from carbonlake import jobs
from carbonlake.plans import gold, silver
from carbonlake.queries import loads
from carbonlake.sources.landing import Landing
from conftest import data_dir

D = data_dir("sf0.001")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_silver_is_jvm_only_and_window_free(spark):
    landing = Landing(spark, D)
    p = plan_of(silver.silver_factors(landing.factor_raw))
    assert not any(n in p for n in PYTHON_NODES)
    assert "Window" not in p
    assert "Generate" in p  # parsed fields come out of one generator per row


def test_fact_load_plan(spark):
    wh = loads.workspace(spark, "plan")
    jobs.run_silver(wh, Landing(spark, D))
    jobs.load_region_dim(wh)
    jobs.load_year_dim(wh)
    jobs.load_sector_dim(wh)
    rows = gold.fact_rows(wh.table("silver", "estimates"), wh.table("silver", "emission_factors"),
                          wh.table("gold", "region_dim"), wh.table("gold", "sector_dim"),
                          wh.table("gold", "year_dim"))
    p = plan_of(gold.number_facts(rows, 0))
    assert not any(n in p for n in PYTHON_NODES)
    assert "Window" not in p
    jobs.load_emissions_fact(wh)
    view = wh.view().filter((F.col("country_name") == "Canada") & (F.col("year") == 2021))
    view.collect()
    p = plan_of(view)
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    formatted = plan_of(view, "formatted")
    assert "EqualTo(country_name,Canada)" in formatted
    assert "EqualTo(year,2021)" in formatted


def test_year_filter_prunes_fact_partitions(spark):
    wh = loads.workspace(spark, "prune")
    jobs.run_silver(wh, Landing(spark, D))
    jobs.run_gold(wh)
    view = wh.view().filter(F.col("year") == 2021)
    view.collect()
    assert "dynamicpruning" in plan_of(view, "formatted").lower()
    assert wh.table("gold", "emission_factors_fact").count() == loads.emissions_fact(spark, D).count()


def test_silver_join_on_id_reads_buckets_without_shuffle(spark):
    wh = Warehouse(spark, new_workspace(spark, "buckets"), "bucketed_", buckets=8).create_layers()
    jobs.run_silver(wh, Landing(spark, D))
    saved = {k: spark.conf.get(k, None) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                                  "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        for k in saved:
            spark.conf.set(k, "-1")
        j = gold.estimate_factor_join(wh.table("silver", "estimates"),
                                      wh.table("silver", "emission_factors"))
        p = plan_of(j)
        assert "SortMergeJoin" in p and "Exchange" not in p
        assert j.count() == gold.estimate_factor_join(
            wh.table("silver", "estimates").repartition(3),
            wh.table("silver", "emission_factors").repartition(5)).count()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
