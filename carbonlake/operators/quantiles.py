"""Exact quantiles with linear interpolation, per group.

The value at quantile q of n sorted values is the one at position
1 + q*(n-1), interpolated between its neighbours.

Rows are first collapsed to distinct (group, value) pairs with counts
(map-side) and checkpointed.  The pairs are range-partitioned on
(group, value), so a group holding a large share of all rows is spread
over several tasks: running counts are computed per (range slice, group)
and each slice is shifted by the counts of the same group in earlier
slices, read from the small table of per-slice totals.  The ranged pairs
are checkpointed too, so every consumer sees the same slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonlake.session import checkpointed


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    quantiles: dict[str, float], slices: int | None = None) -> DataFrame:
    """One row per group: n and one double column per named quantile."""
    g = list(group_cols)
    spark = df.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = checkpointed(df.groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_c")))
    return _pick(_ranked_in_slices(pairs, g, value_col, slices), g, quantiles)


def _ranked_in_slices(pairs: DataFrame, g: list[str], value_col: str, slices: int) -> DataFrame:
    ranged = checkpointed(
        pairs.repartitionByRange(slices, *[F.col(c) for c in g], F.col(value_col))
             .withColumn("_slice", F.spark_partition_id()))
    within = Window.partitionBy("_slice", *g).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, 0)
    local = ranged.select(*g, "_slice", F.col(value_col).cast("double").alias("_v"), "_c",
                          F.sum("_c").over(within).alias("_cum_in"))
    totals = ranged.groupBy("_slice", *g).agg(F.sum("_c").alias("_t"))
    earlier = Window.partitionBy(*g).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice", *g,
        F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_t").over(Window.partitionBy(*g)).alias("_n"))
    # Group keys may be NULL (a group of their own), so they join null-safely.
    o = offsets.select(F.col("_slice").alias("_o_slice"), *[F.col(c).alias(f"_o_{c}") for c in g],
                       "_off", "_n")
    cond = local["_slice"] == o["_o_slice"]
    for c in g:
        cond = cond & local[c].eqNullSafe(o[f"_o_{c}"])
    return local.join(o, cond, "inner").select(
        *g, "_v", "_c", (F.col("_off") + F.col("_cum_in")).alias("_cum"), "_n")


def _pick(ranked: DataFrame, g: list[str], quantiles: dict[str, float]) -> DataFrame:
    start = F.col("_cum") - F.col("_c") + 1
    aggs = [F.max("_n").alias("n")]
    for name, q in quantiles.items():
        pos = F.lit(1.0) + F.lit(q) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((start <= lo) & (lo <= F.col("_cum")), F.col("_v"))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when((start <= hi) & (hi <= F.col("_cum")), F.col("_v"))).alias(f"_{name}_hi"))
        aggs.append(F.max(pos - lo).alias(f"_{name}_frac"))
    out = ranked.groupBy(*g).agg(*aggs)
    cols = [F.col(c) for c in g] + [F.col("n").cast("bigint")]
    for name in quantiles:
        lo, hi, fr = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        cols.append((lo + fr * (hi - lo)).alias(name))
    return out.select(*cols)
