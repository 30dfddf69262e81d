"""Keep one whole row per key: the one that came first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_wins(df: DataFrame, keys: str | Sequence[str], order_col: str,
               count_col: str | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order_col``.

    ``order_col`` must be unique (a landing id), so the winner is exact and
    does not depend on partitioning.  The plan is an aggregation of
    ``min(struct(order_col, ...))``: each map task collapses its own copies
    before the shuffle, so a key landed a billion times still sends one row
    per task, never a whole group to one task.  ``count_col`` optionally adds
    the number of input rows per key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys and c != order_col]
    aggs = [F.min(F.struct(order_col, *others)).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_first.{c}").alias(c) for c in [order_col] + others]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)
