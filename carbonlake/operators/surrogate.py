"""Surrogate keys: dense, gap-free numbering in a given order.

A global ``row_number()`` over an unpartitioned window sends every row to one
task.  ``dense_ids`` instead splits the rows into buckets that each hold a
bounded number of rows, numbers rows inside each bucket in parallel, and
adds each bucket's offset: a running sum of bucket sizes computed over the
small table of bucket counts (one row per bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonlake.session import checkpointed

# Landing ids are unique, so a bucket of this many consecutive ids holds at
# most this many rows.
DEFAULT_ID_BUCKET = 1 << 20


def dense_ids(df: DataFrame, id_col: str, order: Sequence[str | Column],
              bucket: Sequence[Column], start: Column | int = 0,
              partition_by: Sequence[str] = (), checkpoint: bool = False) -> DataFrame:
    """Add ``id_col`` = start + 1-based rank of each row in ``order``.

    ``bucket`` expressions must be monotone in ``order`` (rows of a lower
    bucket come first) and give buckets small enough for one task.  With
    ``partition_by`` the numbering restarts for each partition value.
    ``start`` may be a literal or a column (e.g. a stored maximum joined in).

    Rows are shuffled once, by bucket: the rank inside the bucket and the
    bucket's size come from windows over that one shuffle, the bucket sizes
    are read back from the same partitions (no second shuffle of the rows),
    and only the small table of bucket offsets is joined back.  The ranked
    rows feed both the sizes and the final join; with ``checkpoint`` they
    are written once to the checkpoint folder, so a costly input (parsing,
    joins) is computed once instead of once per branch.
    """
    part = [F.col(p) for p in partition_by]
    bnames = [f"_b{i}" for i in range(len(bucket))]
    keyed = df.select("*", *[b.alias(n) for b, n in zip(bucket, bnames)])
    within = Window.partitionBy(*part, *[F.col(b) for b in bnames])
    ranked = keyed.select("*", F.row_number().over(within.orderBy(*order)).alias("_rn"))
    if checkpoint:
        ranked = checkpointed(ranked)
    sizes = ranked.groupBy(*part, *[F.col(b) for b in bnames]).agg(F.max("_rn").alias("_n"))
    before = Window.partitionBy(*part).orderBy(*[F.col(b) for b in bnames]).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*part, *[F.col(b) for b in bnames],
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    start_col = F.lit(start) if isinstance(start, int) else start
    joined = ranked.join(offsets, on=[*partition_by, *bnames], how="inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (start_col + F.col("_off") + F.col("_rn")).cast("bigint").alias(id_col),
    )


def dense_ids_by_number(df: DataFrame, id_col: str, order_col: str, start: Column | int = 0,
                        partition_by: Sequence[str] = (),
                        bucket_width: int = DEFAULT_ID_BUCKET, checkpoint: bool = False) -> DataFrame:
    """``dense_ids`` ordered by a unique integer column, bucketed by ranges of it."""
    bucket = [F.floor(F.col(order_col) / F.lit(bucket_width))]
    return dense_ids(df, id_col, [F.col(order_col)], bucket, start, partition_by, checkpoint)


def unique_ids(df: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Unique ids above ``start`` in one pass, with no shuffle.

    Each task numbers its own rows above a range reserved for its partition
    (``monotonically_increasing_id``), so ids are unique and larger than
    every stored id, but not gap-free.  A retried task may hand out its
    range in another row order; only one attempt's output is committed."""
    return df.withColumn(id_col, (F.lit(start + 1) + F.monotonically_increasing_id()).cast("bigint"))


def rank_small(df: DataFrame, id_col: str, order: Sequence[Column], start: Column | int = 0) -> DataFrame:
    """Number the rows of a small table (one row per distinct natural key, such
    as a dimension's members) in ``order``.  Uses one window over the whole
    table, so only call it on tables of distinct keys."""
    start_col = F.lit(start) if isinstance(start, int) else start
    return df.withColumn(id_col, (start_col + F.row_number().over(Window.orderBy(*order))).cast("bigint"))
