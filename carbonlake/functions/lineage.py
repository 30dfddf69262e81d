"""Lineage columns stamped on every gold row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source-system code of the lineage keys; the stored region dimension uses it too.
DEFAULT_SYSTEM_CODE = "factorhub"


def lineage_key(system_code: str, key: str | Column) -> Column:
    """``<system_code>.<key>``; a NULL key gives ``<system_code>.``."""
    k = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit(system_code), F.lit("."), F.coalesce(k.cast("string"), F.lit("")))


def lineage_columns(system_code: str, key: str | Column) -> list[Column]:
    return [lineage_key(system_code, key).alias("source_system_key"),
            F.lit(system_code).alias("source_system_code")]
