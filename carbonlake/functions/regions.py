"""Region code to country name, with a parent-code fallback.

A region code is matched case-insensitively against the ISO 3166-1 alpha-2
lookup; a sub-national code such as ``CA-BC`` falls back to the code before
the first ``-``.  Anything else is ``Unknown``.  White space is not trimmed,
and only ``-`` splits (``ROW_EU`` stays whole).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def parent_region(region: str | Column) -> Column:
    """Text before the first '-' (the whole code when there is none)."""
    c = F.col(region) if isinstance(region, str) else region
    return F.substring_index(c, "-", 1)


def with_country(df: DataFrame, region_col: str, country_codes: DataFrame,
                 name_col: str = "country_name", matched_col: str | None = None) -> DataFrame:
    """Add the country name of ``region_col`` (and optionally how it matched).

    The lookup is a small table, which Spark broadcasts by its measured size.
    """
    cc = country_codes.select(F.col("code").alias("_cc_code"), F.col("name").alias("_cc_name"))
    exact = cc.select(F.col("_cc_code").alias("_e_code"), F.col("_cc_name").alias("_e_name"))
    parent = cc.select(F.col("_cc_code").alias("_p_code"), F.col("_cc_name").alias("_p_name"))
    r = F.col(region_col)
    out = (df.join(exact, F.upper(r) == F.col("_e_code"), "left")
             .join(parent, F.upper(parent_region(r)) == F.col("_p_code"), "left"))
    cols = [F.col(c) for c in df.columns]
    cols.append(F.coalesce(F.col("_e_name"), F.col("_p_name"), F.lit(UNKNOWN)).alias(name_col))
    if matched_col:
        cols.append(F.when(F.col("_e_name").isNotNull(), F.lit("code"))
                    .when(F.col("_p_name").isNotNull(), F.lit("parent"))
                    .otherwise(F.lit("none")).alias(matched_col))
    return out.select(*cols)
