"""Sketch-based profiling against exact answers."""

from pyspark.sql import functions as F

from carbonlake.model import EmissionsModel
from carbonlake.plans import silver
from carbonlake.queries import analytics, profiling
from conftest import data_dir

D = data_dir("sf0.01")


def test_distinct_estimates_close_to_exact(spark):
    m = EmissionsModel.at(spark, D)
    p = silver.parse_fields(m.landing.factor_raw,
                            {"activity_id": "$.activity_id", "region": "$.region", "record_id": "$.id"},
                            extra=[F.col("sector")]).filter("is_object")
    exact = {r["sector"]: r for r in p.groupBy("sector").agg(
        F.count_distinct("activity_id").alias("a"), F.count_distinct("region").alias("r"),
        F.count_distinct("record_id").alias("i")).collect()}
    for r in profiling.approx_distinct_activities(spark, D).collect():
        for est, ex in ((r["activities"], exact[r["sector"]]["a"]), (r["regions"], exact[r["sector"]]["r"]),
                        (r["record_ids"], exact[r["sector"]]["i"])):
            if ex < 100:
                assert est == ex
            else:
                assert abs(est - ex) <= 0.05 * ex


def test_quantile_sketch_within_rank_band(spark):
    d = EmissionsModel.at(spark, D).star.filter(F.col("co2e").isNotNull())
    vals = {}
    for r in d.select("country_name", F.col("co2e").cast("double").alias("v")).collect():
        vals.setdefault(r["country_name"], []).append(r["v"])
    for r in profiling.approx_co2e_quantiles(spark, D).collect():
        v = sorted(vals[r["country_name"]])
        n = len(v)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_activities_are_heaviest(spark):
    got = profiling.approx_top_activities(spark, D).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    counts = [r["est_rows"] for r in got]
    assert counts == sorted(counts, reverse=True)
