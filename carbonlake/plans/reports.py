"""Reporting over the star schema: the summary view and dashboard queries.

The summary groups facts by country name (so ``US`` and ``US-CA`` merge),
sector, year, factor name and both units.  Dashboard results are unweighted
means of the summary's group averages, as the dashboard draws them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIEW_NAME = "emission_factors_fact_vw"
SUMMARY_KEYS = ["country_name", "sector_name", "year", "emission_factor_name", "co2e_unit",
                "activity_unit"]

# A decimal average overflows on large accepted values, so whole parts and
# fractions are added up apart.
AVG_CO2E = ("(CAST(SUM(FLOOR(co2e)) AS DOUBLE) + CAST(SUM(co2e - FLOOR(co2e)) AS DOUBLE))"
            " / NULLIF(COUNT(co2e), 0)")
INTENSITY = ("CASE WHEN activity_value <> 0 "
             "THEN CAST(co2e AS DOUBLE) / CAST(activity_value AS DOUBLE) END")
# The summary's measures over facts.
SUMMARY_MEASURES = {
    "avg_co2e": AVG_CO2E,
    "min_co2e": "MIN(co2e)",
    "max_co2e": "MAX(co2e)",
    "avg_factor": f"AVG({INTENSITY})",
    "record_count": "COUNT(*)",
}
SUMMARY_COLUMNS = SUMMARY_KEYS + list(SUMMARY_MEASURES)

# The summary of a part of the facts, by the keys that a fact itself has, in a
# form that can be merged: type, measure over facts.
PART_KEYS = {"region_dim_id": "BIGINT", "sector_dim_id": "BIGINT", "year_dim_id": "BIGINT",
             "emission_factor_name": "STRING", "co2e_unit": "STRING", "activity_unit": "STRING"}
PART_MEASURES = {
    "co2e_whole": ("DECIMAL(38,0)", "SUM(FLOOR(co2e))"),
    "co2e_rest": ("DECIMAL(38,18)", "SUM(co2e - FLOOR(co2e))"),
    "co2e_rows": ("BIGINT", "COUNT(co2e)"),
    "least_co2e": ("DECIMAL(36,18)", "MIN(co2e)"),
    "most_co2e": ("DECIMAL(36,18)", "MAX(co2e)"),
    "factor_sum": ("DOUBLE", f"SUM({INTENSITY})"),
    "factor_rows": ("BIGINT", f"COUNT({INTENSITY})"),
    "fact_rows": ("BIGINT", "COUNT(*)"),
}
# The summary's measures over such parts.
MERGED_MEASURES = {
    "avg_co2e": "(CAST(SUM(co2e_whole) AS DOUBLE) + CAST(SUM(co2e_rest) AS DOUBLE))"
                " / NULLIF(SUM(co2e_rows), 0)",
    "min_co2e": "MIN(least_co2e)",
    "max_co2e": "MAX(most_co2e)",
    "avg_factor": "SUM(factor_sum) / NULLIF(SUM(factor_rows), 0)",
    "record_count": "SUM(fact_rows)",
}

# Dashboard defaults.
DEFAULT_COUNTRIES = ("United States", "Germany", "France", "Canada", "Belgium")
DEFAULT_SECTOR = "Energy"
DEFAULT_YEAR = 2021


def intensity(co2e: str = "co2e", activity_value: str = "activity_value") -> Column:
    """Per-row emission intensity co2e / activity_value as a double; NULL when
    either is NULL or the activity value is zero."""
    a = F.col(activity_value)
    return F.when(a != 0, F.col(co2e).cast("double") / a.cast("double"))


def co2e_summary(star: DataFrame) -> DataFrame:
    """The reporting view: CO2e statistics per six grouping keys.

    NULL measures are counted in ``record_count`` but not averaged; NULL keys
    form their own group.  Partial aggregation runs before the shuffle."""
    return star.groupBy(*SUMMARY_KEYS).agg(
        *[F.expr(sql).alias(name) for name, sql in SUMMARY_MEASURES.items()])


def implied_factor(star: DataFrame) -> DataFrame:
    """Mean of per-row co2e / activity_value per country, sector and year
    (a mean of ratios, not a ratio of sums), with rows used and skipped."""
    r = intensity()
    return star.groupBy("country_name", "sector_name", "year").agg(
        F.avg(r).alias("implied_factor"),
        F.count(r).alias("rows_used"),
        F.count_if(r.isNull()).alias("rows_skipped"),
    )


def report_slice(summary: DataFrame, countries: Sequence[str] = DEFAULT_COUNTRIES,
                 sector: str | None = DEFAULT_SECTOR, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """Summary rows of one dashboard selection (exact, case-sensitive match).
    An empty list, or a NULL sector or year, selects nothing."""
    countries = list(dict.fromkeys(countries or []))
    if not countries or sector is None or year is None:
        return summary.limit(0)
    return summary.filter(F.col("country_name").isin(countries)
                          & (F.col("sector_name") == F.lit(sector))
                          & (F.col("year") == F.lit(year)))


def country_report(summary: DataFrame, countries: Sequence[str] = DEFAULT_COUNTRIES,
                   sector: str | None = DEFAULT_SECTOR, year: int | None = DEFAULT_YEAR) -> DataFrame:
    """Dashboard chart data: per selected country, the plain mean of the
    slice's group averages (ignoring record counts)."""
    return (report_slice(summary, countries, sector, year)
            .groupBy("country_name").agg(F.avg("avg_co2e").alias("avg_co2e")))


def country_mean(summary: DataFrame) -> DataFrame:
    """Unweighted mean of group averages per country, sector and year."""
    return summary.groupBy("country_name", "sector_name", "year").agg(
        F.avg("avg_co2e").alias("mean_of_means"),
        F.count(F.lit(1)).alias("groups"),
    )


def filter_options(star: DataFrame) -> DataFrame:
    """Distinct countries, sectors and years that have at least one fact, and so
    a view row; the view itself need not be computed."""
    used = star.select("country_name", "sector_name", "year").distinct()
    opts = used.select(
        F.explode(F.array(
            F.struct(F.lit("country").alias("kind"), F.col("country_name").alias("value")),
            F.struct(F.lit("sector").alias("kind"), F.col("sector_name").alias("value")),
            F.struct(F.lit("year").alias("kind"), F.col("year").cast("string").alias("value")),
        )).alias("o"))
    return opts.select("o.kind", "o.value").distinct()


def sorted_years(star: DataFrame) -> DataFrame:
    """Distinct non-null years of facts with their ascending position.
    The set of years is tiny, so one ordered window over it is cheap."""
    from pyspark.sql import Window
    years = star.select("year").filter(F.col("year").isNotNull()).distinct()
    return years.select(F.row_number().over(Window.orderBy("year")).cast("int").alias("position"),
                        "year")


def report_batch(summary: DataFrame, requests: DataFrame) -> DataFrame:
    """Every saved selection answered at once: one row per (request, matching
    country).  Names listed twice count once; NULL lists, sectors or years
    select nothing."""
    sel = (requests
           .filter(F.col("countries").isNotNull() & F.col("sector").isNotNull()
                   & F.col("year").isNotNull())
           .select("request_id", F.col("sector").alias("sector_name"), "year",
                   F.explode(F.array_distinct("countries")).alias("country_name")))
    s = summary.select("country_name", "sector_name", "year", "avg_co2e")
    return (sel.join(s, ["country_name", "sector_name", "year"], "inner")
               .groupBy("request_id", "country_name")
               .agg(F.avg("avg_co2e").alias("avg_co2e")))
