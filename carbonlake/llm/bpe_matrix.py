"""Byte-level BPE encoding and decoding over padded matrices.

Strings of similar length are laid out as the rows of one matrix, a column
for each byte. In each round every row merges its leftmost pair of lowest
rank, and the matrix closes the gap, so each round is a few array operations
for thousands of strings. Rows without a pair left are taken out. A very long
string merges all its pairs of lowest rank in a round, as long as that gives the
same tokens, so its time doesn't grow with the square of its length.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carbonlake.llm.batches import small, strings
from carbonlake.llm.pieces import SPLIT_PATTERN, PieceCache

NEVER = np.int32(2**31 - 1)   # rank of a pair that can't be merged
PAD = 0xFFFF                  # fills rows up to the width of their matrix
CELLS = 1 << 21               # matrix cells worked on at once
LONG = 1024                   # a string of more bytes is merged by itself
KEPT_PIECES = 300_000         # pieces whose ids a task keeps


class PairTable:
    """Rank of the token that two adjacent tokens form: a hash table in two
    arrays with linear probing, looked up for many pairs at a time. The rank
    of a token is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[t[:i]] << 16) | ranks[t[i:]]: r for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NEVER, np.int32)
        keys = np.fromiter(pairs, np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            _, first = np.unique(np.where(free, slots, -1), return_index=True)
            first = first[free[first]]
            self.keys[slots[first]] = keys[first]
            self.values[slots[first]] = values[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values = keys[rest], values[rest]
            slots = (slots[rest] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 16) | right
        slots = self._slots(keys)
        out = self.values[slots]
        there = self.keys[slots]
        open_ = np.nonzero((there != keys) & (there != -1))[0]
        out[there == -1] = NEVER
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            there = self.keys[slots[open_]]
            done = (there == keys[open_]) | (there == -1)
            out[open_[done]] = self.values[slots[open_[done]]]
            open_ = open_[~done]
        return out


def merge_rows(tokens: np.ndarray, table: PairTable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, their final tokens padded with ``PAD``), as rows finish."""
    rows = np.arange(len(tokens))
    ranks = table.ranks(tokens[:, :-1].ravel(), tokens[:, 1:].ravel())
    ranks = ranks.reshape(len(tokens), -1)
    while len(rows):
        n, width = tokens.shape
        if width == 1:
            yield rows, tokens
            return
        at = ranks.argmin(axis=1)
        best = ranks[np.arange(n), at]
        done = best == NEVER
        if done.any():
            yield rows[done], tokens[done]
            rows, tokens, ranks = rows[~done], tokens[~done], ranks[~done]
            at, best, n = at[~done], best[~done], len(rows)
            if not n:
                return
        every = np.arange(n)
        tokens[every, at] = best
        stays = np.ones((n, width), bool)
        stays[every, at + 1] = False
        tokens = tokens[stays].reshape(n, width - 1)
        stays = np.ones((n, width - 1), bool)
        stays[every, np.minimum(at + 1, width - 2)] = False
        ranks = ranks[stays].reshape(n, width - 2)
        for column in (at - 1, at):
            near = np.nonzero((column >= 0) & (column < width - 2))[0]
            c = column[near]
            ranks[near, c] = table.ranks(tokens[near, c], tokens[near, c + 1])


def merge_long(tokens: np.ndarray, table: PairTable) -> np.ndarray:
    """Final tokens of one long string.

    Merging one pair after the other, from the left, only differs from merging all
    pairs of the lowest rank at once if a merged token forms a pair of a still lower
    rank with a neighbour. A round ends with the first merge that does."""
    n = len(tokens)
    tokens = np.concatenate([[PAD], tokens, [PAD]]).astype(np.int32)
    after, before = np.arange(1, n + 3, dtype=np.int32), np.arange(-1, n + 1, dtype=np.int32)
    ranks = np.full(n + 2, NEVER, np.int32)     # of each token with the one after it
    ranks[1:n] = table.ranks(tokens[1:n], tokens[2:n + 1])
    left = np.ones(n + 2, bool)
    left[[0, -1]] = False
    while (best := ranks.min()) != NEVER:
        at = np.nonzero(ranks == best)[0]
        # In a chain of overlapping pairs every other one is merged.
        starts = np.concatenate([[True], after[at[:-1]] != at[1:]])
        place = np.arange(len(at))
        at = at[(place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0]
        gone = after[at]
        merged_before = np.concatenate([[False], before[at[1:]] == gone[:-1]])
        pairs = np.minimum(table.ranks(np.where(merged_before, best, tokens[before[at]]),
                                       np.full(len(at), best)),
                           table.ranks(np.full(len(at), best), tokens[after[gone]]))
        lower = np.nonzero(pairs < best)[0]
        if len(lower):
            at, gone = at[:lower[0] + 1], gone[:lower[0] + 1]
        tokens[at], ranks[gone], left[gone] = best, NEVER, False
        after[at] = after[gone]
        before[after[at]] = at
        for first in (at, before[at]):
            ranks[first] = table.ranks(tokens[first], tokens[after[first]])
    return tokens[left]


class MatrixEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, rank_file: bytes, pattern: str):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(t): int(r) for t, r in lines}
        if max(self.ranks.values()) >= PAD:
            raise ValueError(f"ranks must be below {PAD}")
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = {r: t for t, r in self.ranks.items()}
        self.table = PairTable(self.ranks)
        self.split = regex.compile(pattern)
        self.cache = PieceCache(self._pieces, KEPT_PIECES)

    def merged(self, strings: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each string. One that is a token by itself has its id."""
        out, by_width = {}, {}
        for s in strings:
            if (r := self.ranks.get(s)) is not None:
                out[s] = r.to_bytes(4, "little")
            elif len(s) > LONG:
                tokens = self.single[np.frombuffer(s, np.uint8)]
                out[s] = merge_long(tokens, self.table).astype("<u4").tobytes()
            else:
                by_width.setdefault((len(s) - 1).bit_length(), []).append(s)
        for bits, group in by_width.items():
            width = 1 << bits
            step = max(1, CELLS // width)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                longest = max(map(len, part))
                raw = np.frombuffer(b"".join(s.ljust(longest, b"\0") for s in part), np.uint8)
                tokens = self.single[raw].reshape(len(part), longest)
                lengths = np.fromiter(map(len, part), np.int64, len(part))
                tokens[np.arange(longest) >= lengths[:, None]] = PAD
                for rows, final in merge_rows(tokens, self.table):
                    sizes = 4 * (final != PAD).sum(axis=1)
                    data, step_bytes = final.astype("<u4").tobytes(), 4 * final.shape[1]
                    for k, (row, size) in enumerate(zip(rows.tolist(), sizes.tolist())):
                        out[part[row]] = data[k * step_bytes:k * step_bytes + size]
        return out

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        strings = [[s.encode() for s in self.split.findall(p)] for p in pieces]
        ids = self.merged(list({s for found in strings for s in found}))
        return [b"".join([ids[s] for s in found]) for found in strings]

    def encode(self, texts) -> Iterator[bytes]:
        return (b"".join(v) for v in self.cache.values(texts))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(2)
def _encoder(vocabulary: bytes, pattern: str) -> MatrixEncoder:
    """One for each Python worker, which keeps it for its next tasks. Tasks
    clear its cache when they end: the worker may go on with another stage,
    which needs the memory."""
    return MatrixEncoder(vocabulary, pattern)


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode(text: Column, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """BINARY: a text's token ids as little-endian unsigned 32-bit integers,
    without special tokens (null and empty texts: no ids). Each match of
    ``pattern`` is encoded by itself by the ranks in ``rank_file``."""
    vocabulary = _read(rank_file)

    @arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary, pattern)
        for texts in small(batches):
            yield pa.array(encoder.encode(strings(texts)), pa.binary())
        encoder.cache.clear()

    return ids(text)


def decode(ids: Column, rank_file: str) -> Column:
    """BINARY: the bytes that token ids from ``encode`` stand for (null: none)."""
    vocabulary = _read(rank_file)

    @arrow_udf("binary")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary, SPLIT_PATTERN)
        for batch in small(batches):
            yield pa.array((encoder.decode(b or b"") for b in strings(batch)), pa.binary())

    return texts(ids)


def encode_and_decode(text: Column, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """STRUCT<ids: BINARY, decoded: BINARY>: ``encode`` and ``decode`` of its
    result by one Python worker, to check a whole corpus for losses."""
    vocabulary = _read(rank_file)

    @arrow_udf("struct<ids: binary, decoded: binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary, pattern)
        for texts in small(batches):
            ids = list(encoder.encode(strings(texts)))
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()),
                 pa.array(map(encoder.decode, ids), pa.binary())], ["ids", "decoded"])
        encoder.cache.clear()

    return both(text)
