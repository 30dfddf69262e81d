"""Benchmark decontamination: Wu-Manber search for test passages in documents.

Words take the place of characters. All passages of one length share a shift
table: it gives, for the last two words of a window, how far the window can
move on without missing a passage. Where it can't move, the suffix leads to a
bucket of passages, sorted by their first two words, which are compared word
by word. Words are runs of letters, digits and non-ASCII characters, with A-Z
in lower case.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carbonlake.llm.batches import small, strings
from carbonlake.llm.storage import stored

# Test texts searched for at once; more are searched in further passes.
PASS_BYTES = 32 << 20

_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122
               else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_BYTES).split()


class Passages:
    """All passages of ``length`` words, with the items that hold each."""

    def __init__(self, length: int, items_of: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.farthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.bucket: dict[tuple, dict[tuple, list]] = {}
        for passage, items in items_of.items():
            for end in range(self.block, length + 1):
                key = passage[end - self.block:end]
                self.shift[key] = min(self.shift.get(key, length), length - end)
            same_end = self.bucket.setdefault(passage[-self.block:], {})
            same_end.setdefault(passage[:self.block], []).append((list(passage), items))

    def search(self, text: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(start, items) of every occurrence."""
        length, block, shift, farthest = self.length, self.block, self.shift, self.farthest
        end, n = length, len(text)
        while end <= n:
            key = tuple(text[end - block:end])
            far = shift.get(key, farthest)
            if far:
                end += far
                continue
            start = end - length
            for passage, items in self.bucket[key].get(tuple(text[start:start + block]), ()):
                if text[start:end] == passage:
                    yield start, items
            end += 1


def passages(benchmark: Iterable[tuple[str | None, str | None]], window: int) -> list[Passages]:
    """Every run of ``window`` words of every item; a shorter item is one."""
    found: dict[int, dict] = {}
    for item, text in benchmark:
        w = tuple(words(text))
        length = min(window, len(w))
        for i in range(len(w) - length + 1 if w else 0):
            found.setdefault(length, {}).setdefault(w[i:i + length], set()).add(item)
    return [Passages(length, items_of) for length, items_of in sorted(found.items())]


HITS = "struct<n_words: bigint, hits: array<struct<start: bigint, end: bigint>>, items: array<string>>"


def _scan(text: str | None, searched: list[Passages], before: dict | None) -> dict:
    w = words(text)
    spans = [(h["start"], h["end"]) for h in before["hits"]] if before else []
    items = set(before["items"]) if before else set()
    for p in searched:
        for start, of in p.search(w):
            spans.append((start, start + p.length))
            items |= of
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return {"n_words": len(w), "hits": [{"start": a, "end": b} for a, b in merged],
            "items": sorted(i for i in items if i is not None)}


def _hits(text: Column, before: Column | None, benchmark: list, window: int) -> Column:
    kind = pa.struct([("n_words", pa.int64()),
                      ("hits", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                      ("items", pa.list_(pa.string()))])

    if before is None:
        @arrow_udf(HITS)
        def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            searched = passages(benchmark, window)
            for texts in small(batches):
                yield pa.array([_scan(t, searched, None) for t in strings(texts)], kind)

        return scan(text)

    @arrow_udf(HITS)
    def scan_on(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        searched = passages(benchmark, window)
        for texts, earlier in batches:
            yield pa.array([_scan(t, searched, b)
                            for t, b in zip(strings(texts), earlier.to_pylist())], kind)

    return scan_on(text, before)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                  text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", result: str = "found") -> DataFrame:
    """``docs`` with a column ``result``: STRUCT<n_words, hits, items>.

    ``hits`` are the word ranges [start, end) inside any occurrence of
    ``window`` consecutive words of a benchmark item (an item with fewer words
    counts as a whole), merged where they touch; ``items`` the ids, as
    strings, of the items that occur. Null texts have no words. An item
    without an id marks words but is not listed. A column of ``docs`` named
    ``result`` is replaced.

    The benchmark goes to every task in passes of ``PASS_BYTES``; the usual
    one needs a single pass over the documents.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.col(item_text_col).alias("text")).where("text IS NOT NULL")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))).first()[0]
    n = 1 + size // PASS_BYTES
    out = docs
    for k in range(n):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k)
        before = F.col(result) if k else None
        out = out.withColumn(result, _hits(F.col(text_col), before,
                                           [tuple(r) for r in part.collect()], window))
        if k + 1 < n:
            out = stored(out, "passages")
    return out


def n_hit(found: str = "found") -> Column:
    """Number of document words inside any hit."""
    return F.aggregate(f"{found}.hits", F.lit(0).cast("bigint"),
                       lambda total, h: total + h["end"] - h["start"])


def is_contaminated(found: str = "found", percent: int = 5) -> Column:
    """Whether hits cover at least ``percent`` of a document's words."""
    return (n_hit(found) > 0) & (100 * n_hit(found) >= percent * F.col(f"{found}.n_words"))
