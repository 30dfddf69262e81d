"""Line dedup that can be undone: lines found in many documents go, except in
the document with the largest id.

``LineIndex`` keeps an exact table of references, one row for each line key
and document. Lines that reach the threshold also stand in cuckoo filters, one
for each shard of the keys. Adding documents inserts references and marks;
removing documents takes both out again, and the lines that others kept only
because of them follow. The filters are small, so they travel to the
documents: only lines that may be repeated are looked up in the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carbonlake.llm.batches import small, strings
from carbonlake.llm.cuckoo import CuckooFilter, Full
from carbonlake.llm.storage import stored

SHARDS = 64
LEAST_LENGTH = 40
# Filters sent along with the documents. Lines of shards beyond this size are
# looked up in the exact table without being filtered first.
MOST_FILTER_BYTES = 32 << 20
SPACES = b" \t\n\x0b\x0c\r"

REFERENCES = "key BINARY, doc_id BIGINT"
REPEATED = "shard INT, key BINARY, last_doc BIGINT"
FILTERS = "shard INT, filter BINARY"


def line_key(line: bytes) -> bytes | None:
    """128-bit hash of a line without white space at its ends and with A-Z in
    lower case; None if fewer than ``LEAST_LENGTH`` characters are left."""
    line = line.strip(SPACES)
    if len(line) < LEAST_LENGTH or (len(line) < 4 * LEAST_LENGTH
                                    and len(line.decode()) < LEAST_LENGTH):
        return None
    return xxhash.xxh128_digest(line.lower())


def _keys(text: str | None) -> set[bytes]:
    return {k for line in (text or "").encode().split(b"\n") if (k := line_key(line))}


def _pairs(keys) -> np.ndarray:
    return np.frombuffer(b"".join(keys), ">u8").astype(np.uint64).reshape(-1, 2)


def _shard(key: Column) -> Column:
    """The first byte of a key, spread over the shards."""
    return F.conv(F.hex(F.substring(key, 1, 1)), 16, 10).cast("int") % SHARDS


def line_keys(text: Column, filters: dict[int, bytes] | None = None) -> Column:
    """ARRAY<BINARY>: the distinct line keys of a text. With ``filters``, keys
    that the filter of their shard rules out are left out."""

    @arrow_udf("array<binary>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        opened = {s: CuckooFilter.from_bytes(f) for s, f in (filters or {}).items()}
        for texts in small(batches):
            found = [_keys(t) for t in strings(texts)]
            if filters is not None:
                by_shard: dict[int, list[bytes]] = {}
                for k in set().union(*found):
                    by_shard.setdefault(k[0] % SHARDS, []).append(k)
                maybe = set()
                for shard, own in by_shard.items():
                    hit = opened[shard].has(_pairs(own)) if shard in opened else [True] * len(own)
                    maybe.update(k for k, h in zip(own, hit) if h)
                found = [f & maybe for f in found]
            yield pa.array([list(f) for f in found], pa.list_(pa.binary()))

    return keys(text)


@dataclass(frozen=True)
class LineIndex:
    """References, repeated lines and filters, each a table in the shared
    folder. ``add`` and ``remove`` return a new index; the old one stays valid."""

    references: DataFrame
    repeated: DataFrame
    filters: DataFrame
    least_docs: int

    @classmethod
    def empty(cls, spark, least_docs: int = 5) -> LineIndex:
        return cls(*(spark.createDataFrame([], s) for s in (REFERENCES, REPEATED, FILTERS)),
                   least_docs)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
        """With the lines of ``docs``. Rows that share an id, or have none,
        count as one document."""
        new = docs.select(F.explode(line_keys(F.col(text_col))).alias("key"),
                          F.col(id_col).cast("bigint").alias("doc_id"))
        return self._with(self.references.unionByName(new).distinct())

    def remove(self, doc_ids: DataFrame, id_col: str = "doc_id") -> LineIndex:
        """Without the documents whose ids are given."""
        gone = doc_ids.select(F.col(id_col).cast("bigint").alias("doc_id")).distinct()
        return self._with(self.references.join(gone, "doc_id", "left_anti"))

    def _with(self, references: DataFrame) -> LineIndex:
        references = stored(references.select("key", "doc_id"), "line-references")
        repeated = stored(
            references.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("last_doc"))
            .where(F.col("n") >= self.least_docs)
            .select(_shard(F.col("key")).alias("shard"), "key", "last_doc"), "repeated-lines")
        changes = (repeated.join(self.repeated, "key", "left_anti").withColumn("added", F.lit(True))
                   .unionByName(self.repeated.join(repeated, "key", "left_anti")
                                .withColumn("added", F.lit(False))))

        def update(changed: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            shard = int((changed if len(changed) else old)["shard"].iloc[0])
            added = _pairs(changed.loc[changed["added"].astype(bool), "key"])
            removed = _pairs(changed.loc[~changed["added"].astype(bool), "key"])
            try:
                f = CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old) \
                    else CuckooFilter.for_keys(len(added))
                f.remove(removed)
                f.add(added)
            except Full:
                return pd.DataFrame({"shard": [shard], "filter": [None]})
            return pd.DataFrame({"shard": [shard], "filter": [f.to_bytes()]})

        updated = stored(changes.select("shard", "key", "added").groupBy("shard")
                         .cogroup(self.filters.groupBy("shard"))
                         .applyInPandas(update, FILTERS), "line-filters")

        def rebuild(keys: pd.DataFrame) -> pd.DataFrame:
            n = len(keys)
            while True:
                f = CuckooFilter.for_keys(n)
                try:
                    f.add(_pairs(keys["key"]))
                    break
                except Full:
                    n *= 2
            return pd.DataFrame({"shard": [int(keys["shard"].iloc[0])], "filter": [f.to_bytes()]})

        # Filters that ran full are made anew, larger, from the exact table.
        full = updated.where("filter IS NULL").select("shard")
        renewed = (repeated.select("shard", "key").join(F.broadcast(full), "shard", "left_semi")
                   .groupBy("shard").applyInPandas(rebuild, FILTERS))
        filters = updated.where("filter IS NOT NULL").unionByName(renewed)
        return LineIndex(references, repeated, filters, self.least_docs)

    def _small_filters(self) -> dict[int, bytes]:
        filters = stored(self.filters, "line-filters")
        sizes = sorted((r["n"], r["shard"]) for r in
                       filters.select("shard", F.octet_length("filter").alias("n")).collect())
        fit, total = [], 0
        for n, shard in sizes:
            total += n
            if total <= MOST_FILTER_BYTES:
                fit.append(shard)
        empty = CuckooFilter.for_keys(0).to_bytes()
        used = {shard for _, shard in sizes}
        return {**{s: empty for s in range(SHARDS) if s not in used},
                **{r["shard"]: bytes(r["filter"]) for r in
                   filters.where(F.col("shard").isin(fit)).collect()}}

    def drop_repeated(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      result: str = "lines") -> DataFrame:
        """``docs`` with a column ``result``: STRUCT<n_lines, n_dropped, text>.

        ``text`` is the text without the lines that the index knows from at
        least ``least_docs`` documents, unless this document has the largest
        id of those. A null text is one empty line. A column of ``docs`` named
        ``result`` is replaced.
        """
        keys = line_keys(F.col(text_col), self._small_filters())
        own_id = F.col(id_col).cast("bigint")
        drops = (docs.select(own_id.alias("__id"), F.explode(keys).alias("key"))
                 .join(self.repeated.select("key", "last_doc"), "key")
                 .where(~F.col("__id").eqNullSafe(F.col("last_doc")))
                 .groupBy("__id").agg(F.collect_set("key").alias("__keys")))
        return (docs.join(drops, own_id.eqNullSafe(F.col("__id")), "left")
                .withColumn(result, _without(F.col(text_col), F.col("__keys")))
                .drop("__id", "__keys"))


def _without(text: Column, keys: Column) -> Column:
    kind = "struct<n_lines: bigint, n_dropped: bigint, text: string>"

    @arrow_udf(kind)
    def rest(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, gone in batches:
            n_lines, n_dropped, out = [], [], []
            for text, drop in zip(strings(texts), strings(gone)):
                lines = (text or "").encode().split(b"\n")
                drop = set(drop or ())
                kept = [x for x in lines if line_key(x) not in drop] if drop else lines
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
                out.append(b"\n".join(kept).decode())
            yield pa.StructArray.from_arrays(
                [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
                 pa.array(out, pa.string())], ["n_lines", "n_dropped", "text"])

    return rest(text, keys)
