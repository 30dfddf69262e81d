"""SimHash near-duplicates: groups of documents with almost equal fingerprints.

Two fingerprints that differ in at most k bits agree on two or more of k + 2
blocks of bits, so each one goes to a bucket for every pair of blocks. A bucket
is searched through a hierarchical index in Gray order, which returns a link
from each fingerprint to one of its chain instead of all pairs. Connected
components over these links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carbonlake.llm.batches import small, strings
from carbonlake.llm.components import components
from carbonlake.llm.gray_index import linked_groups
from carbonlake.llm.storage import stored

SEED = 42
PART = 8192       # a larger bucket is divided and searched two parts at a time


def simhash(text: str | None, shingle: int = 4) -> int:
    """64-bit fingerprint. A bit is set if it is set in over half of the
    hashes of all runs of ``shingle`` words; fewer words are one run, no words
    give zero. Words are separated by ASCII white space, A-Z in lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    last = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in
                          zip(starts[:len(words) - last].tolist(), (ends[last:] - 1).tolist())),
                         np.uint64, len(words) - last)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i:i + 4096].astype("<u8").view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """BIGINT with the bits of ``simhash``."""

    @arrow_udf("bigint")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small(batches):
            found = np.array([simhash(t, shingle) for t in strings(texts)], np.uint64)
            yield pa.array(found.view(np.int64))

    return of(text)


def _buckets(code: Column, most_bits: int) -> Column:
    """ARRAY<BIGINT>: a bucket for every pair of ``most_bits`` + 2 blocks."""
    n = most_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    block = [F.shiftrightunsigned(code, edges[i]).bitwiseAND(F.lit((1 << edges[i + 1] - edges[i]) - 1))
             for i in range(n)]
    width = -(-64 // n)
    return F.array(*[F.shiftleft(block[i], width) + block[j] + F.lit(k << 2 * width)
                     for k, (i, j) in enumerate(combinations(range(n), 2))])


def near_links(codes: DataFrame, most_bits: int = 4, code_col: str = "code") -> DataFrame:
    """(a, b): links that join all fingerprints connected by steps of at most
    ``most_bits`` differing bits. ``codes`` holds distinct BIGINT fingerprints."""
    rows = codes.select(F.col(code_col).alias("code")) \
        .select("code", F.explode(_buckets(F.col("code"), most_bits)).alias("bucket"))
    wide = (rows.groupBy("bucket").count().where(F.col("count") > PART)
            .select("bucket", F.ceil(F.col("count") / PART).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (rows.join(wide, "bucket", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .select("code", "bucket", part.alias("i"), other.alias("j"))
             .select("code", "bucket", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(held: np.ndarray) -> pa.RecordBatch:
            new = (held[1:, 1:] != held[:-1, 1:]).any(axis=1)
            group = np.concatenate([[0], np.cumsum(new)])
            to = linked_groups(group, held[:, 0].view(np.uint64), most_bits)
            linked = to != np.arange(len(held))
            return pa.RecordBatch.from_arrays(
                [pa.array(held[linked, 0]), pa.array(held[to[linked], 0])], ["a", "b"])

        held = np.zeros((0, 4), np.int64)
        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False)
                                    .astype(np.int64) for c in ("code", "bucket", "i", "j")])
            held = np.concatenate([held, rows]) if len(held) else rows
            if len(held):   # the last group may go on in the next batch
                other = np.nonzero((held[:, 1:] != held[-1, 1:]).any(axis=1))[0]
                whole = other[-1] + 1 if len(other) else 0
                if whole:
                    yield links(np.ascontiguousarray(held[:whole]))
                    held = held[whole:]
        if len(held):
            yield links(np.ascontiguousarray(held))

    return (dealt.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
            .mapInArrow(search, "a BIGINT, b BIGINT"))


def near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text", others: Sequence[str] = ()) -> DataFrame:
    """One row for each document: doc_id, fingerprint (BIGINT), component_id, the
    smallest document id reachable over links of at most ``most_bits`` differing
    bits, group_code, one fingerprint for the whole group, and the columns
    ``others``. Rows without an id get a component_id from their group, if it has any."""
    prints = stored(docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                                fingerprint(F.col(text_col), shingle).alias("fingerprint"), *others),
                    "fingerprints")
    codes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "codes")
    groups = components(near_links(codes, most_bits, "fingerprint"))
    groups = groups.join(codes, groups["node"] == codes["fingerprint"]).drop("fingerprint")
    ids = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = groups.join(ids, "root").select(F.col("node").alias("fingerprint"), "component_id", "root")
    every = codes.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id"),
        F.coalesce("root", "fingerprint").alias("group_code"))
    return prints.join(every, "fingerprint").select("doc_id", "fingerprint", "component_id",
                                                    "group_code", *others)
