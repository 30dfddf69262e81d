"""Cheap profiling with mergeable sketches, for very large landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonlake.model import EmissionsModel
from carbonlake.plans import silver

# HyperLogLog register exponent: relative standard error about 0.8%; small
# cardinalities are kept as exact hash lists inside the sketch.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_activities(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landed sector: exact rows and sketched distinct activities,
    regions and record ids of JSON-object payloads."""
    m = EmissionsModel.at(spark, landing_dir)
    p = silver.parse_fields(m.landing.factor_raw,
                            {"activity_id": "$.activity_id", "region": "$.region", "record_id": "$.id"},
                            extra=[F.col("sector")])
    p = p.filter("is_object")

    def est(c):
        # The sketch skips empty strings, so every value gets a constant
        # prefix (distinct values stay distinct; the empty string counts).
        v = F.concat(F.lit("v:"), F.col(c))
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(v, HLL_LG_K)), F.lit(0)).cast("double")

    return p.groupBy("sector").agg(
        F.count(F.lit(1)).alias("rows"),
        est("activity_id").alias("activities"),
        est("region").alias("regions"),
        est("record_id").alias("record_ids"))


def approx_co2e_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per country: exact n and sketched median and 90th percentile of fact CO2e."""
    d = EmissionsModel.at(spark, landing_dir, materialize=True).star.filter(
        F.col("co2e").isNotNull())
    q = F.percentile_approx(F.col("co2e").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    out = d.groupBy("country_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("country_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_activities(spark: SparkSession, landing_dir: str, top: int = 10) -> DataFrame:
    """The heaviest activities by landing rows.

    Counts come from one partially aggregated group-by (each task reduces
    its rows to one count per activity before the shuffle), so they are
    exact and cost one small shuffle; the top list keeps ``top`` rows per
    task before merging."""
    m = EmissionsModel.at(spark, landing_dir)
    p = silver.parse_fields(m.landing.factor_raw, {"activity_id": "$.activity_id"})
    counts = (p.filter(F.col("is_object") & F.col("activity_id").isNotNull())
               .groupBy("activity_id").agg(F.count(F.lit(1)).cast("double").alias("est_rows")))
    best = counts.orderBy(F.col("est_rows").desc(), F.col("activity_id").asc()).limit(top)
    w = Window.orderBy(F.col("est_rows").desc(), F.col("activity_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "activity_id", "est_rows")
