"""Silver, gold and reporting results computed from a landing folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carbonlake.functions.lineage import DEFAULT_SYSTEM_CODE
from carbonlake.model import EmissionsModel
from carbonlake.plans import gold, reports, silver


def _model(spark, landing_dir, system_code=DEFAULT_SYSTEM_CODE) -> EmissionsModel:
    return EmissionsModel.at(spark, landing_dir, system_code, materialize=True)


def dedup_first_wins(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Earliest landing per factor record id, with its number of copies."""
    return silver.dedup_first_wins(_model(spark, landing_dir).landing.factor_raw)


def estimate_factor_join(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver estimates with the sector and name of their silver factor."""
    m = _model(spark, landing_dir)
    return gold.estimate_factor_join(m.silver_estimates, m.silver_factors).select(
        "id", "factor_name", "estimate_name", "sector", "region", "year", "co2e")


def dimension_key_lookup(spark: SparkSession, landing_dir: str,
                         system_code: str = DEFAULT_SYSTEM_CODE) -> DataFrame:
    """Joined estimates with natural keys swapped for dimension ids."""
    m = _model(spark, landing_dir, system_code)
    return gold.dimension_key_lookup(gold.estimate_factor_join(m.silver_estimates, m.silver_factors),
                                     m.region_dim, m.sector_dim, m.year_dim).select(
        "id", "region_dim_id", "sector_dim_id", "year_dim_id")


def star_join(spark: SparkSession, landing_dir: str,
              system_code: str = DEFAULT_SYSTEM_CODE) -> DataFrame:
    """Every fact row with country, region code, sector and year restored."""
    m = _model(spark, landing_dir, system_code)
    return gold.star_join(m.fact, m.region_dim, m.sector_dim, m.year_dim)


def co2e_summary(spark: SparkSession, landing_dir: str, system_code: str = DEFAULT_SYSTEM_CODE,
                 view_name: str = reports.VIEW_NAME) -> DataFrame:
    """The reporting view, also registered as a temporary view ``view_name``."""
    s = _model(spark, landing_dir, system_code).summary.select(*reports.SUMMARY_COLUMNS)
    s.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def implied_factor(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean per-row emission intensity per country, sector and year."""
    return reports.implied_factor(_model(spark, landing_dir).star)


def country_report(spark: SparkSession, landing_dir: str,
                   countries: Sequence[str] = reports.DEFAULT_COUNTRIES,
                   sector: str | None = reports.DEFAULT_SECTOR,
                   year: int | None = reports.DEFAULT_YEAR) -> DataFrame:
    """Average CO2e by country for one dashboard selection."""
    return reports.country_report(_model(spark, landing_dir).summary, countries, sector, year)


def report_slice(spark: SparkSession, landing_dir: str,
                 countries: Sequence[str] = reports.DEFAULT_COUNTRIES,
                 sector: str | None = reports.DEFAULT_SECTOR,
                 year: int | None = reports.DEFAULT_YEAR) -> DataFrame:
    """The summary rows behind one dashboard selection."""
    return reports.report_slice(_model(spark, landing_dir).summary, countries, sector,
                                year).select(*reports.SUMMARY_COLUMNS)


def country_mean(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unweighted mean of group averages per country, sector and year."""
    return reports.country_mean(_model(spark, landing_dir).summary)


def filter_options(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Dashboard choice lists: countries, sectors and years with view rows."""
    return reports.filter_options(_model(spark, landing_dir).star)


def sorted_years(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ascending distinct years of the view with their position."""
    return reports.sorted_years(_model(spark, landing_dir).star)


def report_batch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every saved dashboard selection answered in one job."""
    m = _model(spark, landing_dir)
    return reports.report_batch(m.summary, m.landing.report_requests)
