"""Removal of long strings that occur more than once anywhere in a corpus.

Repeats are found by hashes around anchors. No suffix array is built and no
prefix doubling done: that would sort a row for every byte of the corpus in
each round. Every string of ``LENGTH`` bytes has an anchor: the first of its
half-length strings with the smallest hash. Equal strings have equal anchors at
equal places, so only strings around the same anchor can be equal, and one row
stands for all strings around it.

1. Spark groups anchors by their hash. Those that are unique drop out.
2. The others are grouped by the hash of the whole stretch around the anchor. In
   a stretch found twice, all strings are repeated.
3. What is left are stretches where a repeat begins or ends. Their bytes meet
   by anchor, and the hashes of both halves of each single string decide.

Hashes have 64 bits and are taken from polynomial prefix sums. Different strings
with equal hashes would count as repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carbonlake.llm.batches import small, strings
from carbonlake.llm.storage import stored

LENGTH = 400
HALF = LENGTH // 2
SEGMENT = 1 << 20       # strings of a text that are hashed together
GROUP = 4096            # stretches around one anchor that a task compares at once

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)


class _Powers:
    """Powers of the base and of its inverse, as far as they were needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> None:
        if n > len(cls.up):
            n = max(n, 1 << 16)
            up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2**64), np.uint64)
            up[0] = down[0] = 1
            cls.up, cls.down = np.cumprod(up), np.cumprod(down)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    _Powers.upto(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _Powers.up[:len(data)], out=out[1:])
    return out


def hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to each end."""
    h = (prefix[end] - prefix[start]) * _Powers.down[start]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor hash, stretch hash, first, last): runs of consecutive strings of
    ``LENGTH`` bytes, by their starts, that have the same anchor."""
    n = len(data) - LENGTH + 1
    prefix = prefix_hashes(data)
    at = np.arange(len(data) - HALF + 1)
    half = hashes(prefix, at, at + HALF)
    low = _smallest(half, LENGTH - HALF + 1)
    # The anchor of string s is the first place from s on that has the minimum
    # low[s]. A string begins a new run if the minimum changes, or if the one
    # before began with its anchor.
    new = np.ones(n, bool)
    new[1:] = (low[1:] != low[:-1]) | (half[:n - 1] == low[:-1])
    first = np.nonzero(new)[0]
    last = np.append(first[1:], n) - 1
    return low[first], hashes(prefix, first, last + LENGTH), first, last


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _rows(text: str | None) -> Iterator[tuple]:
    """(anchor, stretch, first, last, n). A stretch that a text holds several
    times is one row; the strings in all of them are repeated, which rows
    without anchor say."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    for begin in range(0, len(data) - LENGTH + 1, SEGMENT):
        anchor, whole, first, last = stretches(data[begin:begin + SEGMENT + LENGTH - 1])
        _, one, of, n = np.unique(whole, return_index=True, return_inverse=True,
                                  return_counts=True)
        yield from zip(anchor[one].view(np.int64).tolist(), whole[one].view(np.int64).tolist(),
                       (first[one] + begin).tolist(), (last[one] + begin).tolist(), n.tolist())
        again = n[of] > 1
        if again.any():
            for a, b in _merged(list(zip((first[again] + begin).tolist(),
                                         (last[again] + begin + 1).tolist()))):
                yield None, None, a, b - 1, 2


STRETCH = pa.struct([("anchor", pa.int64()), ("whole", pa.int64()), ("first", pa.int32()),
                     ("last", pa.int32()), ("n", pa.int32())])


def _stretches(text: Column) -> Column:
    @arrow_udf("array<struct<anchor: bigint, whole: bigint, first: int, last: int, n: int>>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small(batches):
            lengths, columns = [0], [[] for _ in STRETCH]
            for t in strings(texts):
                found = list(_rows(t))
                lengths.append(lengths[-1] + len(found))
                for column, values in zip(columns, zip(*found)):
                    column.extend(values)
            flat = pa.StructArray.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, STRETCH)], fields=list(STRETCH))
            yield pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), flat)

    return of(text)


def _cut_out(text: Column, wanted: Column) -> Column:
    """The bytes of the wanted stretches of a text."""

    @arrow_udf("array<binary>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            out = []
            for text, w in zip(strings(texts), strings(lists)):
                data = text.encode()
                out.append([data[s["first"]:s["last"] + LENGTH] for s in w])
            yield pa.array(out, pa.list_(pa.binary()))

    return cut(text, wanted)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings found in two stretches of the same anchor, for the stretches
    that occur once. Rows come sorted by anchor and part."""
    names = ("id", "text_hash", "start", "end")

    def repeated(rows: list[dict]) -> pa.RecordBatch:
        keys, of, at = [], [], []
        for i, r in enumerate(rows):
            data = np.frombuffer(r["data"], np.uint8)
            start = np.arange(r["last"] - r["first"] + 1)
            if r["parts"] > 1:   # each part of a large group takes its share of the places
                anchor = hashes(p := prefix_hashes(data), s := np.arange(len(data) - HALF + 1),
                                s + HALF)
                place = int(np.nonzero(anchor.view(np.int64) == r["anchor"])[0][0])
                start = start[(place - start) % r["parts"] == r["part"]]
            else:
                p = prefix_hashes(data)
            # Hashes of both halves, as one number.
            left, right = hashes(p, start, start + HALF), hashes(p, start + HALF, start + LENGTH)
            keys.append(left * np.uint64(3) ^ (right >> np.uint64(7)) ^ (right << np.uint64(57)))
            of.append(np.full(len(start), i))
            at.append(start)
        keys, of, at = map(np.concatenate, (keys, of, at))
        _, which, n = np.unique(keys, return_inverse=True, return_counts=True)
        once = np.array([r["n"] == 1 for r in rows])
        hit = np.nonzero((n[which] > 1) & once[of])[0]
        spans = {}
        if len(hit):
            breaks = np.nonzero((np.diff(at[hit]) != 1) | (np.diff(of[hit]) != 0))[0] + 1
            for part in np.split(hit, breaks):
                r = rows[of[part[0]]]
                spans.setdefault(len(spans), (r["id"], r["text_hash"],
                                              r["first"] + int(at[part[0]]),
                                              r["first"] + int(at[part[-1]]) + LENGTH))
        columns = list(zip(*spans.values())) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    held: list[dict] = []
    for batch in batches:
        for r in batch.to_pylist():
            if len(held) >= GROUP // 2 and (r["anchor"], r["part"]) != (held[-1]["anchor"],
                                                                    held[-1]["part"]):
                yield repeated(held)
                held = []
            held.append(r)
    if held:
        yield repeated(held)


def _remove(text: Column, spans: Column) -> Column:
    kind = "struct<n_removed: bigint, spans: array<struct<start: bigint, end: bigint>>, kept: binary>"
    types = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
             pa.binary()]

    @arrow_udf(kind)
    def rest(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            removed, merged, kept = [], [], []
            for text, s in zip(strings(texts), strings(lists)):
                data = (text or "").encode()
                gone = _merged([(x["start"], x["end"]) for x in s or ()])
                edges = [0, *(e for span in gone for e in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(len(data) - len(kept[-1]))
                merged.append([{"start": a, "end": b} for a, b in gone])
            yield pa.StructArray.from_arrays(
                [pa.array(v, t) for v, t in zip((removed, merged, kept), types)],
                ["n_removed", "spans", "kept"])

    return rest(text, spans)


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    result: str = "rest") -> DataFrame:
    """``docs`` with a column ``result``: STRUCT<n_removed, spans, kept>.

    Every byte inside a string of ``LENGTH`` bytes that also starts at another
    place of any text goes; ``kept`` has the other bytes, ``spans`` the removed
    ranges. All copies of a string go, and strings don't cross texts. Null
    texts are empty. A column of ``docs`` named ``result`` is replaced.
    """
    own = [F.coalesce(F.col(id_col).cast("bigint"), F.lit(0)), F.xxhash64(F.col(text_col))]
    rows = docs.select(own[0].alias("id"), own[1].alias("text_hash"),
                       F.explode(_stretches(F.col(text_col))).alias("s")) \
        .select("id", "text_hash", "s.*")

    # Anchors found more than once; alike: all their stretches are the same.
    anchors = stored(
        rows.where("anchor IS NOT NULL").groupBy("anchor")
        .agg(F.sum("n").alias("total"), F.min("whole").alias("a"), F.max("whole").alias("b"))
        .where("total > 1").select("anchor", (F.col("a") == F.col("b")).alias("alike")), "anchors")
    found = stored(rows.join(anchors, "anchor", "left")
                   .where("anchor IS NULL OR alike IS NOT NULL"), "stretches")
    mixed = found.where("NOT alike")
    wholes = stored(
        mixed.groupBy("anchor", "whole").agg(
            F.sum("n").cast("int").alias("n"),
            F.min(F.struct("id", "text_hash", "first", "last")).alias("one")), "wholes")

    # One stretch of each kind goes to its anchor with its bytes.
    wide = wholes.groupBy("anchor").count().select(
        "anchor", F.least(F.ceil(F.col("count") / GROUP), F.lit(HALF)).cast("int").alias("parts"))
    wanted = (wholes.join(wide, "anchor").select("one.*", "anchor", "n", "parts")
              .groupBy("id", "text_hash")
              .agg(F.collect_list(F.struct("first", "last", "anchor", "n", "parts")).alias("w")))
    texts = docs.select(own[0].alias("id"), own[1].alias("text_hash"),
                        F.col(text_col).alias("text")).where(F.octet_length("text") >= LENGTH)
    cut = (texts.join(wanted, ["id", "text_hash"])
           .select("id", "text_hash", "w", _cut_out(F.col("text"), F.col("w")).alias("data"))
           .select("id", "text_hash", F.explode(F.arrays_zip("w", "data")).alias("x"))
           .select("id", "text_hash", "x.w.*", "x.data")
           .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    edges = (cut.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
             .mapInArrow(_compare, "id BIGINT, text_hash BIGINT, start BIGINT, end BIGINT"))

    whole = found.where("anchor IS NULL OR alike").unionByName(
        mixed.join(wholes.where("n > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi"))
    spans = (whole.select("id", "text_hash", F.col("first").cast("bigint").alias("start"),
                          (F.col("last") + LENGTH).cast("bigint").alias("end"))
             .unionByName(edges).groupBy("id", "text_hash")
             .agg(F.collect_list(F.struct("start", "end")).alias("__spans"))
             .withColumnsRenamed({"id": "__id", "text_hash": "__hash"}))
    return (docs.join(spans, (own[0] == F.col("__id")) & (own[1] == F.col("__hash")), "left")
            .withColumn(result, _remove(F.col(text_col), F.col("__spans")))
            .drop("__id", "__hash", "__spans"))
