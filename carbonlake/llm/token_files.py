"""Token-id files: whole corpora as Simple-8b words, in document order.

A file is Parquet with one row for each block of whole documents. A block's
ids are packed into 64-bit little-endian words: the top four bits of a word
select how many ids it holds and how wide they are, the other 60 hold them,
first id lowest. Selector 0 is an escape: the next word is one id of up to 64
bits. Each block states the ids before it in its file and the length of every
document, so blocks decode independently, whole arrays at a time.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonlake.llm.batches import small
from carbonlake.llm.pieces import LONG_PIECE, cut
from carbonlake.llm.token_count import byte_symbols
from carbonlake.session import new_workspace

# Selectors 1 to 14: how many ids a word holds; each is 60 // count bits wide.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
SELECTORS = {count: i + 1 for i, count in enumerate(COUNTS)}
PAYLOAD = np.uint64((1 << 60) - 1)
MAX_KEPT = 700_000    # pieces and words whose ids a Python worker keeps
# Characters that versions of Unicode or regular expression libraries may class
# differently: all but Latin and the usual white space. Without them, this is how the
# library splits a text into words.
UNSURE = "[^\t\n\r -~\u00a1-\u024f]"
LETTER = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
DIGIT = "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
WORD = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{DIGIT}]+| ?[^\s{LETTER}{DIGIT}]+"
        r"|\s+(?!\S)|\s+")
# A space at the start or after white space, where texts can't be cut at every space.
SPACED = r"(^|[\s\v\x1c-\x1f\x{85}\pZ]) "
BLOCK_IDS = 1 << 18   # a block is closed once it has this many ids

BLOCKS = ("file INT, block INT, start BIGINT, n_ids BIGINT, doc_ids ARRAY<BIGINT>, "
          "lengths ARRAY<BIGINT>, words BINARY")
DOCUMENTS = "file INT, doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"


def _widths(ids: np.ndarray) -> np.ndarray:
    """Bits that each id needs."""
    high = ids >> np.uint64(32)
    # Halves are small enough to be exact as doubles, whose exponent is the width.
    low = np.frexp((ids & np.uint64(0xFFFFFFFF)).astype(np.float64))[1].astype(np.uint8)
    if not high.any():
        return low
    return np.where(high > 0, np.frexp(high.astype(np.float64))[1].astype(np.uint8) + 32, low)


def pack(ids: np.ndarray) -> np.ndarray:
    """The words that hold unsigned 64-bit ``ids``."""
    n = len(ids)
    padded = np.concatenate([ids.astype(np.uint64), np.zeros(COUNTS[0], np.uint64)])
    widest = widths = _widths(padded)
    best = np.zeros(n, np.uint8)       # 0: too wide for a word
    for count in range(1, COUNTS[0] + 1):
        if count > 1:                  # the widest of `count` ids from here on
            widest = np.maximum(widest[:-1], widths[count - 1:])
        if count in SELECTORS:
            fits = widest[:n] <= 60 // count
            if count > 1 and not fits.any():
                break                  # more ids have to be narrower still
            best[fits] = count
    steps, starts, i = np.maximum(best, 1).tolist(), [], 0
    while i < n:
        starts.append(i)
        i += steps[i]
    starts = np.array(starts, np.int64)
    count = best[starts]
    place = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(count == 0)[:-1]]) \
        if n else starts
    words = np.zeros(len(starts) + int((count == 0).sum()), np.uint64)
    for c, selector in SELECTORS.items():
        own = np.nonzero(count == c)[0]
        if len(own):
            held = padded[starts[own][:, None] + np.arange(c)]
            held <<= np.arange(c, dtype=np.uint64) * np.uint64(60 // c)
            words[place[own]] = np.bitwise_or.reduce(held, axis=1) | np.uint64(selector << 60)
    escaped = np.nonzero(count == 0)[0]
    words[place[escaped] + 1] = padded[starts[escaped]]
    return words


def unpack(words: np.ndarray, n_ids: int) -> np.ndarray:
    """The first ``n_ids`` ids that ``words`` hold."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)   # words that follow an escape
    for i in np.nonzero(selector == 0)[0].tolist():
        if not raw[i]:
            raw[i + 1] = True
    selector[raw] = 0
    per_word = np.array([0, *COUNTS])[selector]
    per_word[raw] = 1
    at = np.cumsum(per_word) - per_word
    out = np.zeros(int(per_word.sum()), np.uint64)
    out[at[raw]] = words[raw]
    for c, s in SELECTORS.items():
        own = np.nonzero(selector == s)[0]
        shifts = np.arange(c, dtype=np.uint64) * np.uint64(60 // c)
        mask = np.uint64((1 << (60 // c)) - 1)
        out[at[own][:, None] + np.arange(c)] = ((words[own] & PAYLOAD)[:, None] >> shifts) & mask
    return out[:n_ids]


class LibraryEncoder:
    """Ids by the ``tokenizers`` library, for a byte-level BPE file.

    Arrow finds the distinct pieces of many texts, and the library's model gets each
    word of them once. Pieces are split into words here only where that is sure to
    give what the library gives; others go through all of the library's steps."""

    def __init__(self, tokenizer_json: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unsure = re.compile("|".join([UNSURE, *added])).search
        self.split = re.compile(WORD).findall
        self.symbols = dict(enumerate(byte_symbols()))
        self.kept = functools.lru_cache(MAX_KEPT)(self._piece)

    def _word(self, word: str) -> bytes:
        tokens = self.model.tokenize(word.encode().decode("latin-1").translate(self.symbols))
        return array("I", [t.id for t in tokens]).tobytes()

    def _piece(self, piece: str) -> bytes:
        if self.unsure(piece):
            encoded = self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)
            return array("I", encoded[0].ids).tobytes()
        words = self.split(piece)
        return self._word(piece) if len(words) == 1 else b"".join(self._ids(words))

    def _ids(self, pieces: list[str]) -> list[bytes]:
        return [(self.kept if len(p) <= LONG_PIECE else self._piece)(p) for p in pieces]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text (null: none)."""
        texts = pc.fill_null(texts, "")
        spaced = pc.match_substring_regex(texts, SPACED)
        parts = pc.split_pattern(pc.if_else(spaced, "", texts), " ")
        starts = parts.offsets.to_numpy()
        words = parts.values.dictionary_encode()
        # The first piece of a text has no space before it.
        first = self._ids(parts.values.take(pa.array(starts[:-1])).to_pylist())
        other = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._ids([" " + p for p in other]) + first, pa.large_binary())
        places = words.indices.to_numpy().copy()
        places[starts[:-1]] = len(words.dictionary) + np.arange(len(texts))
        whole = pa.ListArray.from_arrays(parts.offsets, ids.take(pa.array(places)))
        out = pc.binary_join(whole, pa.scalar(b"", pa.large_binary())).to_pylist()
        for i in np.nonzero(spaced.to_numpy(zero_copy_only=False))[0].tolist():
            head, *rest = cut(texts[i].as_py())
            out[i] = b"".join(self._ids([head, *[" " + p for p in rest]]))
        return out


@functools.lru_cache(2)
def _encoder(vocabulary: bytes) -> LibraryEncoder:
    """One for each Python worker, which keeps it for its next tasks."""
    return LibraryEncoder(vocabulary)


def new_folder(spark: SparkSession) -> str:
    """A new path for token files in the session's shared folder."""
    return new_workspace(spark, "token-files")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text",
                      files: int | None = None) -> None:
    """Encode whole texts (null: empty), each followed by ``end_id``, and write
    them to ``path`` in ascending document id, null ids first. ``files``
    defaults to the session's shuffle partitions."""
    with open(tokenizer_file, "rb") as f:
        vocabulary = f.read()
    end = end_id.to_bytes(4, "little")
    schema = pa.schema([("file", pa.int32()), ("block", pa.int32()), ("start", pa.int64()),
                        ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("words", pa.binary())])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        start = block = size = file = 0
        doc_ids, held = [], []

        def closed():
            ids = np.frombuffer(b"".join(held), "<u4")
            row = [[file], [block], [start], [len(ids)], [doc_ids],
                   [[len(h) // 4 for h in held]], [pack(ids).astype("<u8").tobytes()]]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(row, schema.types)], schema=schema)

        for batch in small(batches):
            file = batch.column("file")[0].as_py()
            for doc_id, ids in zip(batch.column("id").to_pylist(),
                                   encoder.encode(batch.column("text"))):
                doc_ids.append(doc_id)
                held.append(ids + end)
                size += len(held[-1]) // 4
                if size >= BLOCK_IDS:
                    yield closed()
                    start, block, size, doc_ids, held = start + size, block + 1, 0, [], []
        if held:
            yield closed()

    n = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange(n, F.col("id")).sortWithinPartitions("id")
     .select(F.spark_partition_id().alias("file"), "id", "text")
     .mapInArrow(blocks, BLOCKS)
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of ``path``: doc_id, start (ids of all
    documents before it), n_tokens and its ids as little-endian unsigned
    32-bit integers."""
    schema = pa.schema([("file", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                b = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = unpack(np.frombuffer(b["words"], "<u8"), b["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum(b["lengths"])
                starts = ends - b["lengths"]
                cuts = zip((4 * starts).tolist(), (4 * ends).tolist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b["file"]] * len(ends), pa.int32()),
                     pa.array(b["doc_ids"], pa.int64()), pa.array(b["start"] + starts),
                     pa.array(b["lengths"], pa.int64()),
                     pa.array([ids[i:j] for i, j in cuts], pa.binary())], schema=schema)

    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.groupBy("file").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file, so one task can add them up.
    bases = sizes.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return (blocks.mapInArrow(documents, DOCUMENTS).join(F.broadcast(bases), "file")
            .select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids"))
