"""Versions of a record: runs of equal content in landing order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Landing ids of one slice. A record that lands very often is worked on in
# slices, so no task holds all its landings.
SLICE_IDS = 1_000_000


def versions(rows: DataFrame, key: str, order_col: str, content: Sequence[str],
             keep: Sequence[str] = (), slice_ids: int = SLICE_IDS) -> DataFrame:
    """One row for each version of each ``key``: the row that opens it.

    A row opens a version if it is the first of its key or differs from the row
    just before it (by ``order_col``, a unique BIGINT) in any ``content`` column;
    null equals null. Adds ``version`` (from 1), ``next_order`` (where the next
    version opens, null for the last) and ``landings`` (rows in the version).
    """
    parts = [key, "_slice"]
    inside = Window.partitionBy(*parts).orderBy(order_col)
    slices = Window.partitionBy(key).orderBy("_slice")
    earlier = slices.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key)

    held = rows.select(
        key, order_col, *keep, F.struct(*content).alias("_now"),
        F.floor(F.col(order_col) / slice_ids).alias("_slice"))
    ends = (held.groupBy(*parts)
            .agg(F.count("*").alias("_n"), F.max_by("_now", order_col).alias("_last"))
            .select(*parts, F.lag("_last").over(slices).alias("_carried"),
                    F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                    F.sum("_n").over(whole).alias("_total")))
    placed = held.select("*", F.row_number().over(inside).alias("_place"),
                         F.lag("_now").over(inside).alias("_previous")).join(ends, parts)
    previous = F.coalesce("_previous", "_carried")
    opening = placed.where(previous.isNull() | ~previous.eqNullSafe(F.col("_now"))).withColumn(
        "_place", F.col("_place") + F.col("_before")).drop("_before", "_previous", "_carried")

    at = F.struct(F.col(order_col).alias("order"), F.col("_place").alias("place"))
    starts = (opening.groupBy(*parts).agg(F.count("*").alias("_n"), F.min(at).alias("_first"))
              .select(*parts, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                      F.lead("_first").over(slices).alias("_following")))
    numbered = opening.select("*", F.row_number().over(inside).alias("_version"),
                              F.lead(at).over(inside).alias("_next")).join(starts, parts)
    following = F.coalesce("_next", "_following")
    return numbered.select(
        key, order_col, *keep, "_now.*",
        (F.col("_version") + F.col("_before")).cast("int").alias("version"),
        following["order"].alias("next_order"),
        (F.coalesce(following["place"], F.col("_total") + 1) - F.col("_place")).alias("landings"))
