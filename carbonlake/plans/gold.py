"""Gold layer: a star schema of three dimensions and one emissions fact.

Dimensions hold one row per distinct natural key and get surrogate ids in
natural-key order.  The fact has one row per silver estimate that joins its
factor and all three dimensions: region and year come from the estimate,
sector and name from the factor.  No aggregation happens here.

Joins to dimensions carry no broadcast hint: dimension tables read back from
storage are broadcast by the planner when their size is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution converts a
join at run time once a dimension's measured size is known.  A dimension
that outgrows the threshold falls back to a shuffle join.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonlake.functions.lineage import DEFAULT_SYSTEM_CODE, lineage_columns
from carbonlake.operators.surrogate import rank_small, unique_ids

REGION_DIM_SCHEMA = ("region_dim_id BIGINT, region_code STRING, country_name STRING, "
                     "source_system_key STRING, source_system_code STRING")
SECTOR_DIM_SCHEMA = ("sector_dim_id BIGINT, sector_name STRING, source_system_key STRING, "
                     "source_system_code STRING")
YEAR_DIM_SCHEMA = "year_dim_id BIGINT, year INT, source_system_key STRING, source_system_code STRING"
FACT_SCHEMA = ("emission_factors_fact_id BIGINT, region_dim_id BIGINT, sector_dim_id BIGINT, "
               "year_dim_id BIGINT, emission_factor_name STRING, co2e DECIMAL(36,18), "
               "co2e_unit STRING, activity_value DECIMAL(36,18), activity_unit STRING, "
               "source_system_key STRING, source_system_code STRING")
STAR_COLUMNS = ["source_system_key", "country_name", "region_code", "sector_name", "year",
                "emission_factor_name", "co2e_unit", "activity_unit", "co2e", "activity_value"]

def _columns(schema: str) -> list[str]:
    return [f.strip().split(" ")[0] for f in re.split(r",(?![^()]*\))", schema)]


REGION_DIM_COLUMNS = _columns(REGION_DIM_SCHEMA)
SECTOR_DIM_COLUMNS = _columns(SECTOR_DIM_SCHEMA)
YEAR_DIM_COLUMNS = _columns(YEAR_DIM_SCHEMA)
FACT_COLUMNS = _columns(FACT_SCHEMA)


# -- natural keys -----------------------------------------------------------

def region_members(silver_regions: DataFrame) -> DataFrame:
    return silver_regions.select("region_code", "country_name")


def sector_members(silver_factors: DataFrame) -> DataFrame:
    """Distinct factor sectors; NULL is one member."""
    return silver_factors.select(F.col("sector").alias("sector_name")).distinct()


def year_members(silver_factors: DataFrame) -> DataFrame:
    """Distinct non-null factor years (years seen only on estimates are not members)."""
    return silver_factors.select("year").filter(F.col("year").isNotNull()).distinct()


# -- numbering new members --------------------------------------------------

def number_region_members(new: DataFrame, system_code: str, start=0) -> DataFrame:
    out = rank_small(new, "region_dim_id", [F.col("region_code").asc()], start)
    return out.select("region_dim_id", "region_code", "country_name",
                      *lineage_columns(system_code, "region_code"))


def number_sector_members(new: DataFrame, system_code: str, start=0) -> DataFrame:
    out = rank_small(new, "sector_dim_id", [F.col("sector_name").asc_nulls_last()], start)
    return out.select("sector_dim_id", "sector_name", *lineage_columns(system_code, "sector_name"))


def number_year_members(new: DataFrame, system_code: str, start=0) -> DataFrame:
    out = rank_small(new, "year_dim_id", [F.col("year").asc()], start)
    return out.select("year_dim_id", "year", *lineage_columns(system_code, "year"))


def region_dim(silver_regions: DataFrame, system_code: str = DEFAULT_SYSTEM_CODE) -> DataFrame:
    """Region dimension loaded from empty."""
    return number_region_members(region_members(silver_regions), system_code)


def sector_dim(silver_factors: DataFrame, system_code: str = DEFAULT_SYSTEM_CODE) -> DataFrame:
    """Sector dimension loaded from empty; exactly one NULL member when any
    factor has no sector."""
    return number_sector_members(sector_members(silver_factors), system_code)


def year_dim(silver_factors: DataFrame, system_code: str = DEFAULT_SYSTEM_CODE) -> DataFrame:
    """Year dimension loaded from empty."""
    return number_year_members(year_members(silver_factors), system_code)


# -- fact -------------------------------------------------------------------

def estimate_factor_join(silver_estimates: DataFrame, silver_factors: DataFrame) -> DataFrame:
    """Silver estimates paired with the silver factor of the same id (inner).

    Both sides are unique on id, so the shuffle join has no hot keys."""
    e = silver_estimates.alias("e")
    f = silver_factors.alias("f")
    return e.join(f, F.col("e.id") == F.col("f.id"), "inner").select(
        F.col("e.id").alias("id"),
        F.col("e.activity_id").alias("activity_id"),
        F.col("f.name").alias("factor_name"),
        F.col("e.emission_factor_name").alias("estimate_name"),
        F.col("f.sector").alias("sector"),
        F.col("e.region").alias("region"),
        F.col("e.year").alias("year"),
        F.col("e.co2e").alias("co2e"),
        F.col("e.co2e_unit").alias("co2e_unit"),
        F.col("e.activity_value").alias("activity_value"),
        F.col("e.activity_unit").alias("activity_unit"),
    )


def dimension_key_lookup(joined: DataFrame, region_dim_df: DataFrame, sector_dim_df: DataFrame,
                         year_dim_df: DataFrame) -> DataFrame:
    """Swap region, sector and year for surrogate ids; rows with any
    unmatched (or NULL) key drop out."""
    r = region_dim_df.select("region_dim_id", F.col("region_code").alias("_r"))
    s = sector_dim_df.select("sector_dim_id", F.col("sector_name").alias("_s"))
    y = year_dim_df.select("year_dim_id", F.col("year").alias("_y"))
    return (joined.join(r, joined["region"] == r["_r"], "inner")
                  .join(s, joined["sector"] == s["_s"], "inner")
                  .join(y, joined["year"] == y["_y"], "inner")
                  .drop("_r", "_s", "_y"))


def fact_rows(silver_estimates: DataFrame, silver_factors: DataFrame, region_dim_df: DataFrame,
              sector_dim_df: DataFrame, year_dim_df: DataFrame,
              system_code: str = DEFAULT_SYSTEM_CODE) -> DataFrame:
    """Fact rows without surrogate ids, keyed by ``<system_code>.<estimate id>``."""
    keyed = dimension_key_lookup(estimate_factor_join(silver_estimates, silver_factors),
                                 region_dim_df, sector_dim_df, year_dim_df)
    return keyed.select(
        "region_dim_id", "sector_dim_id", "year_dim_id",
        F.col("factor_name").alias("emission_factor_name"),
        "co2e", "co2e_unit", "activity_value", "activity_unit",
        *lineage_columns(system_code, "id"),
    )


def number_facts(rows: DataFrame, start: int = 0) -> DataFrame:
    """Give new fact rows unique ids above ``start`` (the stored maximum).

    Fact ids only need to be unique, so they are handed out per task in one
    pass over the rows being loaded: no shuffle, and the join pipeline that
    produces the rows runs once."""
    return unique_ids(rows, "emission_factors_fact_id", start).select(*FACT_COLUMNS)


def emissions_fact(silver_estimates: DataFrame, silver_factors: DataFrame, region_dim_df: DataFrame,
                   sector_dim_df: DataFrame, year_dim_df: DataFrame,
                   system_code: str = DEFAULT_SYSTEM_CODE) -> DataFrame:
    """Emissions fact loaded from empty."""
    return number_facts(fact_rows(silver_estimates, silver_factors, region_dim_df, sector_dim_df,
                                  year_dim_df, system_code))


def star_join(fact: DataFrame, region_dim_df: DataFrame, sector_dim_df: DataFrame,
              year_dim_df: DataFrame) -> DataFrame:
    """Every fact row with its country, region code, sector and year restored."""
    r = region_dim_df.select("region_dim_id", "region_code", "country_name")
    s = sector_dim_df.select("sector_dim_id", "sector_name")
    y = year_dim_df.select("year_dim_id", "year")
    return (fact.join(r, "region_dim_id").join(s, "sector_dim_id").join(y, "year_dim_id")
                .select(*STAR_COLUMNS))
