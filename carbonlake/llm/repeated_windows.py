"""Removal of repeated passages of words: count-min sketch first, exact count second.

A passage is removed if a window of ``LENGTH`` words is found anywhere else. Most
windows are found once, so every slice of the corpus first sends only a few bits
of each window's hash: the cells of a count-min sketch that it touches. The
sketches of all slices are merged, range of hashes by range, and each slice is
told which of its windows may occur twice. A sketch can count too much, never too
little, so no repeat is lost. Only these windows then travel with their full
hashes and are grouped exactly.

Slices are stored once, as buckets, and all answers come to them: the texts are
never shuffled. The number of ranges grows with the number of windows, so what a
task holds stays the same.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carbonlake.llm.batches import small
from carbonlake.llm.storage import stored
from carbonlake.session import new_workspace

LENGTH = 35
# Average number of windows whose hashes are compared in one task.
RANGE_WINDOWS = 4 << 20
# Each of the two rows of a range's sketch has 2^24 cells.
CELL_BITS = 24
# Slices that are read from a file at once.
GROUP = 2
# Text for each bucket of slices, on average.
BUCKET_BYTES = 16 << 20
# Bytes hashed at once; a longer word is hashed by itself.
PIECE = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_WORD_BASE, _WINDOW_BASE, _CHECK_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93


# -- hashes of windows -------------------------------------------------------

@lru_cache(maxsize=None)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    def of(b: int) -> np.ndarray:
        steps = np.full(1 << bits, b, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return of(base), of(pow(base, -1, 1 << 64))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _sums(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each start and end."""
    power, back = _powers(base, max(20, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * power[:len(values)], out=total[1:])
    return _mixed((total[ends] - total[starts]) * back[starts])


class Words:
    """The words of several texts: where they start and end, and whose they are."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        self.data, self.offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        inside = ~_SPACE[self.data]
        breaks = np.unique(self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))])
        start, end = inside.copy(), inside.copy()
        start[1:] &= ~inside[:-1]
        start[breaks] = inside[breaks]
        end[:-1] &= ~inside[1:]
        end[breaks - 1] = inside[breaks - 1]
        self.starts, self.ends = np.flatnonzero(start), np.flatnonzero(end) + 1
        # The first word of each text, and the number of all words.
        self.firsts = np.searchsorted(self.starts, self.offsets)

    def hashes(self) -> np.ndarray:
        out, at = np.empty(len(self.starts), np.uint64), 0
        while at < len(out):
            first = self.starts[at]
            to = int(np.searchsorted(self.ends, first + PIECE, "right"))
            if to == at:
                out[at] = xxhash.xxh64_intdigest(self.data[first:self.ends[at]].tobytes())
                at += 1
                continue
            piece = self.data[first:self.ends[to - 1]].astype(np.uint64) + np.uint64(1)
            out[at:to] = _sums(piece, _WORD_BASE, self.starts[at:to] - first, self.ends[at:to] - first)
            at = to
        return out


class Windows:
    """The different windows of a slice, by hash, with the range of each."""

    def __init__(self, words: Words, ranges: int):
        n = len(words.starts)
        text = np.repeat(np.arange(len(words.firsts) - 1), np.diff(words.firsts))
        self.at = np.flatnonzero(text[:-LENGTH + 1] == text[LENGTH - 1:]) if n >= LENGTH else text[:0]
        self.word_hashes = words.hashes()
        all_hashes = _sums(self.word_hashes, _WINDOW_BASE, self.at, self.at + LENGTH)
        self.hashes, self.one, self.which, self.times = np.unique(
            all_hashes, return_index=True, return_inverse=True, return_counts=True)
        self.width = (1 << 64) // ranges + 1
        edges = np.array([k * self.width for k in range(1, ranges)], np.uint64)
        self.edges = np.concatenate([[0], np.searchsorted(self.hashes, edges), [len(self.hashes)]])

    def parts(self) -> Iterator[tuple[int, int, int]]:
        """(range, first, last) of the windows in each range that has any."""
        for k, (a, b) in enumerate(zip(self.edges[:-1].tolist(), self.edges[1:].tolist())):
            if a < b:
                yield k, a, b

    def cells(self, k: int, a: int, b: int) -> np.ndarray:
        """32 bits of each hash of a range, ascending."""
        shift = max(0, self.width.bit_length() - 32)
        return ((self.hashes[a:b] - np.uint64(k * self.width)) >> np.uint64(shift)).astype(np.uint32)

    def checks(self) -> np.ndarray:
        """A second, independent hash of each window."""
        at = self.at[self.one]
        return (_sums(self.word_hashes, _CHECK_BASE, at, at + LENGTH) >> np.uint64(32)).astype(np.uint32)

    def answered(self, answers: list[dict] | None) -> np.ndarray:
        """One yes or no for each window, from the answers of its range."""
        told = {x["range"]: x["bits"] for x in answers or ()}
        yes = np.zeros(len(self.hashes), bool)
        for k, a, b in self.parts():
            if k in told:
                yes[a:b] = _bits(told[k], b - a)
        return yes


def _packed(ascending: np.ndarray) -> bytes:
    """Steps between numbers, their first bytes first, which compresses well."""
    steps = np.diff(ascending, prepend=ascending.dtype.type(0))
    return steps.view(np.uint8).reshape(len(steps), -1).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(planes.T.copy().view(kind).ravel(), dtype=kind)


def _bits(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=n).astype(bool)


# -- slices ------------------------------------------------------------------

def _slices(text_col: str):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for i, rows in enumerate(small(batches)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema) as out:
                out.write_batch(rows)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int64()), "slice": pa.array([i], pa.int64()),
                "words": pa.array([len(Words(rows[text_col]).starts)], pa.int64()),
                "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
    return cut


def _read(rows: bytes) -> pa.RecordBatch:
    return next(iter(pa.ipc.open_stream(rows)))


def _stored_slices(docs: DataFrame, text_col: str) -> DataFrame:
    """(part, slice, words, rows), with the slices of one part in one bucket."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    name = f"slices_{uuid.uuid4().hex}"
    (docs.mapInArrow(_slices(text_col), "part BIGINT, slice BIGINT, words BIGINT, rows BINARY")
     .write.bucketBy(1 + size // BUCKET_BYTES, "part").option("compression", "zstd")
     .option("parquet.block.row.count.limit", GROUP).option("path", new_workspace(spark, "slices"))
     .saveAsTable(name))
    slices = spark.table(name)
    # The files stay; only their name leaves the catalog.
    spark.sql(f"DROP TABLE {name}")
    return slices


# -- questions and answers ---------------------------------------------------

_ASKED = "range BIGINT, part BIGINT, slice BIGINT, hashes BINARY, checks BINARY"
_ANSWER = "part BIGINT, slice BIGINT, range BIGINT, bits BINARY"


def _question(k: int, part: int, slice_: int, hashes: bytes, checks: bytes | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "range": pa.array([k], pa.int64()), "part": pa.array([part], pa.int64()),
        "slice": pa.array([slice_], pa.int64()), "hashes": pa.array([hashes], pa.binary()),
        "checks": pa.array([checks], pa.binary())})


def _sketches(text_col: str, ranges: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, i, rows in zip(*(batch[c] for c in ("part", "slice", "rows"))):
                windows = Windows(Words(_read(rows.as_buffer())[text_col]), ranges)
                for k, a, b in windows.parts():
                    yield _question(k, part.as_py(), i.as_py(), _packed(windows.cells(k, a, b)), None)
    return ask


def _candidates(text_col: str, ranges: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, i, rows, maybe in zip(*(batch[c] for c in ("part", "slice", "rows", "maybe"))):
                windows = Windows(Words(_read(rows.as_buffer())[text_col]), ranges)
                wanted, checks = windows.answered(maybe.as_py()), windows.checks()
                for k, a, b in windows.parts():
                    some = wanted[a:b]
                    if some.any():
                        yield _question(k, part.as_py(), i.as_py(), _packed(windows.hashes[a:b][some]),
                                        checks[a:b][some].tobytes())
    return ask


def _estimated(asked: pa.Table) -> list[np.ndarray]:
    """For each slice, which of its windows the merged sketch counts twice."""
    def places(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return cells >> np.uint32(32 - CELL_BITS), (cells * np.uint32(0x9E3779B1)) >> np.uint32(
            32 - CELL_BITS)

    sketch = np.zeros((2, 1 << CELL_BITS), np.uint8)
    for cells in asked["hashes"]:
        for row, place in zip(sketch, places(_unpacked(cells.as_buffer(), np.uint32))):
            # More than two is as good as two.
            row[place] = np.minimum(row[place], 1) + 1
    out = []
    for cells in asked["hashes"]:
        a, b = places(_unpacked(cells.as_buffer(), np.uint32))
        out.append(np.minimum(sketch[0][a], sketch[1][b]) > 1)
    return out


def _counted(asked: pa.Table) -> list[np.ndarray]:
    """For each slice, which of its windows other slices hold as well."""
    hashes = [_unpacked(h.as_buffer(), np.uint64) for h in asked["hashes"]]
    checks = np.concatenate([np.frombuffer(c.as_buffer(), np.uint32) for c in asked["checks"]])
    every = np.concatenate(hashes)
    order = np.lexsort((checks, every))
    every, checks = every[order], checks[order]
    same = (every[1:] == every[:-1]) & (checks[1:] == checks[:-1])
    twice = np.zeros(len(every), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return np.split(twice, np.cumsum([len(h) for h in hashes])[:-1])


def _answers(questions: DataFrame, answer: Callable[[pa.Table], list[np.ndarray]],
             name: str) -> DataFrame:
    """(part, name): the answers to all slices of a part."""
    def reply(asked: pa.Table) -> pa.Table:
        bits = [np.packbits(b).tobytes() for b in answer(asked)]
        return pa.table({"part": asked["part"], "slice": asked["slice"], "range": asked["range"],
                         "bits": pa.array(bits, pa.binary())})

    told = questions.groupBy("range").applyInArrow(reply, _ANSWER)
    return stored(told.groupBy("part").agg(
        F.collect_list(F.struct("slice", "range", "bits")).alias(name)), name)


def _told(slices: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    """``slices``, each with its own answers."""
    own = F.filter(name, lambda x: x["slice"] == F.col("slice"))
    return slices.join(answers, "part", "left").withColumn(name, own)


# -- removal -----------------------------------------------------------------

def _removal(text_col: str, ranges: int):
    kinds = [("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, maybe, surely in zip(*(batch[c] for c in ("rows", "maybe", "surely"))):
                rows = _read(data.as_buffer())
                words = Words(rows[text_col])
                windows = Windows(words, ranges)
                repeated = windows.times > 1
                asked = np.flatnonzero(windows.answered(maybe.as_py()))
                repeated[asked] |= _told_apart(windows, asked, surely.as_py())
                change = np.zeros(len(words.starts) + 1, np.int64)
                first = windows.at[repeated[windows.which]]
                change[first] += 1
                change[first + LENGTH] -= 1
                keep = np.cumsum(change[:-1]) == 0
                counts, removed, kept = np.diff(words.firsts), [], []
                for i, (a, b) in enumerate(zip(words.firsts[:-1], words.firsts[1:])):
                    text = words.data[words.offsets[i]:words.offsets[i + 1]].tobytes().split()
                    kept.append(b" ".join(compress(text, keep[a:b].tolist())))
                    removed.append(int(b - a - np.count_nonzero(keep[a:b])))
                rest = pa.StructArray.from_arrays(
                    [pa.array(c, k) for c, (_, k) in zip((counts, removed, kept), kinds)],
                    [n for n, _ in kinds])
                yield pa.RecordBatch.from_arrays([*rows.columns, rest], [*rows.schema.names, "__rest"])
    return remove


def _told_apart(windows: Windows, asked: np.ndarray, answers: list[dict] | None) -> np.ndarray:
    """Answers to the windows at ``asked`` alone, in their order."""
    told = {x["range"]: x["bits"] for x in answers or ()}
    yes = np.zeros(len(asked), bool)
    for k, a, b in windows.parts():
        i, j = np.searchsorted(asked, (a, b))
        if i < j:
            yes[i:j] = _bits(told[k], j - i)
    return yes


def remove_repeated(docs: DataFrame, text_col: str = "text", result: str = "rest") -> DataFrame:
    """``docs`` with a column ``result``: STRUCT<n_words, n_removed, kept>.

    Words are what white space (ASCII) separates. Every word inside a window of
    ``LENGTH`` words that also starts at another place of any text goes; ``kept``
    has the other words, joined by spaces. All copies of a window go, and windows
    don't cross texts. Null texts have no words. Rows stay as they are, repeated
    ones and those without an id too. A column of ``docs`` named ``result`` is
    replaced.
    """
    docs = docs.drop(result)
    slices = _stored_slices(docs, text_col)
    ranges = 1 + (slices.agg(F.sum("words")).first()[0] or 0) // RANGE_WINDOWS
    maybe = _answers(slices.select("part", "slice", "rows").mapInArrow(
        _sketches(text_col, ranges), _ASKED), _estimated, "maybe")
    likely = _told(slices, maybe, "maybe")
    surely = _answers(likely.select("part", "slice", "rows", "maybe").mapInArrow(
        _candidates(text_col, ranges), _ASKED), _counted, "surely")
    schema = StructType(docs.schema.fields + StructType.fromDDL(
        "__rest struct<n_words: bigint, n_removed: bigint, kept: string>").fields)
    return (_told(likely, surely, "surely").select("rows", "maybe", "surely")
            .mapInArrow(_removal(text_col, ranges), schema).withColumnRenamed("__rest", result))
