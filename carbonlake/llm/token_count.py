"""Token counts of a byte-level BPE vocabulary, without producing token ids.

Each string between two split points starts as one symbol for each byte. A
heap holds the adjacent pairs that the vocabulary can merge, a doubly linked
list the symbols that are left. The pair of lowest rank is merged until none
is left; the count is the number of first symbols less the merges.
"""

from __future__ import annotations

import functools
import heapq
import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carbonlake.llm.batches import small, strings
from carbonlake.llm.pieces import SPLIT_PATTERN, PieceCache


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters stand for themselves, the other bytes take
    the characters from U+0100 on, in order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def merges_left(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols remain once no adjacent pair can be merged."""
    n = left = len(symbols)
    if n < 2:
        return n
    sym: list[str | None] = list(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    rank = ranks.get
    heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
            if (r := rank((a, b))) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i]
        if sym[i] != a or j >= n or sym[j] != b:
            continue  # one of the two has been merged since
        whole = sym[i] = a + b
        sym[j] = None
        left -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := rank((whole, sym[k]))) is not None:
                heapq.heappush(heap, (r, i, whole, sym[k]))
        if (h := before[i]) >= 0 and (r := rank((sym[h], whole))) is not None:
            heapq.heappush(heap, (r, h, sym[h], whole))
    return left


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does for a byte-level BPE
    file; special tokens inside a text count as one token each."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i
                      for i, m in enumerate(spec["model"]["merges"])}
        self.symbols = byte_symbols()
        self.split = regex.compile(SPLIT_PATTERN)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.cache = PieceCache(lambda pieces: [self._count(p) for p in pieces])
        self._string_count = functools.lru_cache(100_000)(self._merged)

    def _merged(self, string: str) -> int:
        return merges_left([self.symbols[b] for b in string.encode()], self.ranks)

    def _count(self, piece: str) -> int:
        parts = self.special.split(piece) if self.special else [piece]
        return len(parts) - 1 + sum(
            (self._string_count if len(s) < 50 else self._merged)(s)
            for part in parts for s in self.split.findall(part))

    def counts(self, texts) -> list[int]:
        return [sum(v) for v in self.cache.values(texts)]


@functools.lru_cache(2)
def _counter(vocabulary: bytes) -> TokenCounter:
    """One for each Python worker, which keeps it for its next tasks."""
    return TokenCounter(vocabulary)


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Number of tokens of a text column (BIGINT; null and empty texts: 0).

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library.
    It is read here and sent with the tasks, so executors need no copy.
    """
    with open(tokenizer_file, "rb") as f:
        vocabulary = f.read()

    @arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(vocabulary)
        for texts in small(batches):
            yield pa.array(counter.counts(strings(texts)), pa.int64())

    return count(F.col(text) if isinstance(text, str) else text)
