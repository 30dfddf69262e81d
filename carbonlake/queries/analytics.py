"""Analytical reports over the star schema and the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonlake.functions.lineage import DEFAULT_SYSTEM_CODE
from carbonlake.model import EmissionsModel
from carbonlake.operators.ordered import max_before
from carbonlake.operators.quantiles import exact_quantiles
from carbonlake.plans import gold, reports, silver


def _model(spark, landing_dir, system_code=DEFAULT_SYSTEM_CODE) -> EmissionsModel:
    return EmissionsModel.at(spark, landing_dir, system_code, materialize=True)


def activity_region_comparison(spark: SparkSession, landing_dir: str) -> DataFrame:
    """CO2e of one activity across countries, per activity, units and year."""
    d = _model(spark, landing_dir).star.filter(F.col("co2e").isNotNull())
    agg = d.groupBy("activity_id", "activity_unit", "co2e_unit", "year").agg(
        F.count_distinct("country_name").alias("countries"),
        F.min("co2e").alias("min_co2e"),
        F.max("co2e").alias("max_co2e"),
        F.min(F.struct("co2e", "country_name")).alias("_lo"),
        F.min(F.struct((-F.col("co2e")).alias("neg"), "country_name")).alias("_hi"))
    return agg.select(
        "activity_id", "activity_unit", "co2e_unit", "year", "countries", "min_co2e", "max_co2e",
        F.when(F.col("min_co2e") != 0,
               F.col("max_co2e").cast("double") / F.col("min_co2e").cast("double")).alias("spread"),
        F.col("_lo.country_name").alias("lowest_country"),
        F.col("_hi.country_name").alias("highest_country"))


def year_over_year_change(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Record-weighted average CO2e (kg) per country, sector and year, against
    the previous year present for the same country and sector."""
    d = _model(spark, landing_dir).star.filter(
        F.col("co2e").isNotNull() & (F.col("co2e_unit") == "kg"))
    yearly = d.groupBy("country_name", "sector_name", "year").agg(
        F.expr(reports.AVG_CO2E).alias("avg_co2e"))
    w = Window.partitionBy("country_name", "sector_name").orderBy("year")
    prev = yearly.select("*", F.lag("year").over(w).alias("prev_year"),
                         F.lag("avg_co2e").over(w).alias("prev_avg"))
    change = F.col("avg_co2e") - F.col("prev_avg")
    return prev.select(
        "country_name", "sector_name", "year", "avg_co2e", "prev_year", "prev_avg",
        change.alias("change"),
        F.when(F.col("prev_avg") != 0, change / F.col("prev_avg")).alias("pct_change"))


def country_rank_by_sector(spark: SparkSession, landing_dir: str, top: int = 5) -> DataFrame:
    """Top countries by record-weighted average CO2e in each sector and year."""
    d = _model(spark, landing_dir).star.filter(
        F.col("co2e").isNotNull() & F.col("country_name").isNotNull()
        & F.col("sector_name").isNotNull() & F.col("year").isNotNull())
    per = d.groupBy("sector_name", "year", "country_name").agg(
        F.expr(reports.AVG_CO2E).alias("avg_co2e"), F.count(F.lit(1)).alias("facts"))
    w = Window.partitionBy("sector_name", "year").orderBy(F.col("avg_co2e").desc(),
                                                          F.col("country_name").asc())
    ranked = per.select("*", F.row_number().over(w).cast("int").alias("rank"))
    return ranked.filter(F.col("rank") <= top).select(
        "sector_name", "year", "rank", "country_name", "avg_co2e", "facts")


def co2e_percentiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Exact median and 90th percentile of CO2e per country and sector."""
    d = _model(spark, landing_dir).star.filter(F.col("co2e").isNotNull())
    return exact_quantiles(d, ["country_name", "sector_name"], "co2e", {"p50": 0.5, "p90": 0.9})


def fetch_freshness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landed sector: volume, first and last landing time, and rows that
    landed earlier in time than some row with a lower landing id."""
    raw = EmissionsModel.at(spark, landing_dir).landing.factor_raw.select("id", "sector", "fetched_at")
    flagged = max_before(raw, "id", "fetched_at", "_prev_max")
    return flagged.groupBy("sector").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.count_if(F.col("fetched_at") < F.col("_prev_max")).alias("late_rows"))


def activity_factor_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per silver activity: factor rows, distinct regions and years, landing
    rows carrying it, and the share of rows with unit type Energy."""
    m = _model(spark, landing_dir)
    s = m.silver_factors.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("factors"),
        F.count_distinct("region").alias("regions"),
        F.count_distinct("year").alias("years"),
        (F.count_if(F.col("unit_type") == "Energy") / F.count(F.lit(1))).alias("energy_share"))
    landed = (silver.parse_fields(m.landing.factor_raw, {"activity_id": "$.activity_id"})
              .filter("is_object").groupBy("activity_id").agg(F.count(F.lit(1)).alias("landings")))
    j = s.join(landed, s["activity_id"].eqNullSafe(landed["activity_id"]), "left")
    return j.select(s["activity_id"], "factors", "regions", "years",
                    F.coalesce(F.col("landings"), F.lit(0)).alias("landings"), "energy_share")


def sector_year_coverage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Facts per sector and year with countries covered, Unknown-country facts
    and facts measured in kWh."""
    d = _model(spark, landing_dir).star
    return d.groupBy("sector_name", "year").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_distinct("country_name").alias("countries"),
        F.count_if(F.col("country_name") == "Unknown").alias("unknown_facts"),
        F.count_if(F.col("activity_unit") == "kWh").alias("energy_facts"))
