"""Shards of nearly equal size from sampled splitters.

A size-weighted sample of text hashes gives quantile boundaries, which cut the
corpus into many ranges. Ranges that came out overfull, such as that of a very
common text, are subdivided. The exact size of every range then places it in
one running total over the corpus, which is cut into shards. Copies of a text
share a range, so most of them share a shard.
"""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonlake.llm.storage import stored

STEP = 32
RANGES = STEP * STEP  # ranges cut by splitters
SAMPLE = 32_768       # expected number of sampled keys
ROW_BYTES = 8         # size of a row beside its text
LARGE = 200           # documents over 1 / LARGE of a shard are placed one by one

ROWS = "doc_id BIGINT, size BIGINT, text_crc32 BIGINT, shard INT, slot BIGINT"


def _splitters(rows: DataFrame, total: int) -> list[int]:
    """RANGES - 1 hashes in order, about equal sizes apart. A row is drawn with
    a chance in proportion to its size, decided by a hash."""
    rate = SAMPLE / total
    chance = F.pmod(F.xxhash64("doc_id", "h", "size"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = sorted(rows.where(chance < F.col("size") * rate).select("h", "size").collect())
    weights = list(accumulate(max(1.0, size * rate) for _, size in drawn)) or [1.0]
    out, i = [], 0
    for k in range(1, RANGES):
        while i < len(drawn) - 1 and weights[i] < weights[-1] * k / RANGES:
            i += 1
        out.append(drawn[i][0] if drawn else 0)
    return out


def _numbers(values: list[int]) -> Column:
    """A constant ARRAY<BIGINT>."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _at(values: list[int], place: Column) -> Column:
    return F.element_at(_numbers(values), place.cast("int") + 1)


def _below(numbers: Column, x: Column) -> Column:
    return F.size(F.filter(numbers, lambda n: n <= x))


def _range_of(x: Column, splitters: list[int]) -> Column:
    """How many splitters lie at or below ``x``, looked up in two steps."""
    block = F.greatest(_below(_numbers(splitters[::STEP]), x), F.lit(1))
    inside = F.slice(_numbers(splitters), (block - 1) * STEP + 1, F.lit(STEP))
    return (block - 1) * STEP + _below(inside, x)


def _place_large(large: list, shards: int, total: int) -> tuple[list[tuple], list[int]]:
    """Rows of the large documents, each in the shard with least so far, and
    what the other documents fill every shard up to."""
    filled = [(0, s, 0) for s in range(shards)]
    rows = []
    for r in sorted(large, key=lambda r: -r["size"]):
        size, shard, slot = heapq.heappop(filled)
        rows.append((r["doc_id"], r["size"], r["text_crc32"], shard, slot))
        heapq.heappush(filled, (size + r["size"], shard, slot + 1))
    sizes = [size for size, _, _ in sorted(filled, key=lambda f: f[1])]
    level, open_ = total / shards, shards
    for size in sorted(sizes, reverse=True):   # a shard above the level takes no more
        if size <= level:
            break
        open_ -= 1
        level = (level * (open_ + 1) - size) / max(open_, 1)
    return rows, [max(0, int(level) - size) for size in sizes]


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row for each document: doc_id, size (UTF-8 bytes of the text, none
    for a null, and ``ROW_BYTES``), text_crc32, shard and slot.

    Shards are 0 to ``shards`` - 1. Their total sizes differ by about one
    percent at most, unless a single document is larger than a shard should
    be. Slots count a shard's documents from 0 without gaps.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    every = stored(docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("h")),
        "shard-keys")
    total = every.agg(F.sum("size")).first()[0] or 1
    is_large = F.col("size") * shards * LARGE > total     # fewer than shards x LARGE rows
    large, room = _place_large(every.where(is_large).collect(), shards, total)
    rows = every.where(~is_large)
    rest = max(1, total - sum(r[1] for r in large))
    ranged = rows.withColumn("range", _range_of(F.col("h"), _splitters(rows, rest)))

    # Subdivide ranges of over twice the mean; any order inside one will do.
    sizes = {r["range"]: r["n"] for r in
             ranged.groupBy("range").agg(F.sum("size").alias("n")).collect()}
    parts = [1 + sizes.get(r, 0) * RANGES // (2 * rest) for r in range(RANGES)]
    first = [0, *accumulate(parts)]
    pieces = ranged.withColumn("piece", _at(first, F.col("range")) + F.pmod(
        F.xxhash64("doc_id", "size"), _at(parts, F.col("range"))))
    measured = {r["piece"]: (r["n"], r["size"]) for r in pieces.groupBy("piece").agg(
        F.count("*").alias("n"), F.sum("size").alias("size")).collect()}
    before = [[0, *accumulate(measured.get(p, (0, 0))[k] for p in range(first[-1]))]
              for k in (0, 1)]

    inside = Window.partitionBy("piece").orderBy("h", "doc_id")
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = _at(before[1], F.col("piece")) + F.sum("size").over(running) - F.col("size")
    cuts = list(accumulate(room))[:-1]
    placed = stored(pieces.select(
        "doc_id", "size", "text_crc32",
        (_at(before[0], F.col("piece")) + F.row_number().over(inside) - 1).alias("place"),
        (_below(_numbers(cuts), start) if cuts else F.lit(0)).alias("shard")), "shard-places")
    starts = {r["shard"]: r["place"] for r in
              placed.groupBy("shard").agg(F.min("place").alias("place")).collect()}
    taken = [sum(1 for r in large if r[3] == s) for s in range(shards)]
    slot = F.col("place") - _at([starts.get(s, 0) - taken[s] for s in range(shards)],
                                F.col("shard"))
    return (placed.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))
            .unionByName(spark.createDataFrame(large, ROWS)))
