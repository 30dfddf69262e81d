"""Running aggregates in a global order without a single-task window.

``max_before`` gives each row the largest value among rows earlier in a
unique integer order (a landing id).  Rows are cut into id ranges that hold
at most ``bucket_width`` rows; each range gets the maximum of all earlier
ranges from the small per-range table, and the running maximum inside a
range is a window partitioned by range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonlake.operators.surrogate import DEFAULT_ID_BUCKET


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
               partition_by: Sequence[str] = (), bucket_width: int = DEFAULT_ID_BUCKET,
               initial: Column | None = None) -> DataFrame:
    """Add ``out_col`` = max(value_col) over rows with a smaller ``order_col``
    (within ``partition_by``), or ``initial`` / NULL when there is none.

    Rows are shuffled once, by id range; the per-range maxima are read back
    from the same partitions and only that small table is joined back."""
    part = list(partition_by)
    keyed = df.select("*", F.floor(F.col(order_col) / F.lit(bucket_width)).alias("_mb"))
    wi = Window.partitionBy(*part, "_mb").orderBy(order_col)
    inner = keyed.select("*", F.max(value_col).over(
        wi.rowsBetween(Window.unboundedPreceding, -1)).alias("_inner"))
    per_bucket = inner.groupBy(*part, "_mb").agg(F.max(value_col).alias("_bmax"))
    wb = Window.partitionBy(*part).orderBy("_mb").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(*part, "_mb", F.max("_bmax").over(wb).alias("_prior"))
    joined = inner.join(prior, [*part, "_mb"], "inner")
    parts = [F.col("_prior"), F.col("_inner")]
    if initial is not None:
        parts.append(initial)
    best = F.greatest(*parts)
    return joined.select(*[F.col(c) for c in df.columns], best.alias(out_col))
