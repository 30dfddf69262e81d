"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, folder) and returns what it keeps of ``docs``
with the same columns; the last one returns token ids, checked by decoding
them. ``run`` writes every stage as Parquet to the session's shared folder and
goes on from there, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlake.llm import bpe_matrix, decontaminate, line_dedup, simhash
from carbonlake.llm.queries import judged, table, tokenizer
from carbonlake.llm.storage import stored


def _named_apart(docs: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """``docs`` with numbers for the names of its further columns, so that none
    clashes with a column that an operator adds, and the columns under their old
    names, in their old order."""
    names = {c: c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)}
    return (docs.select(*[docs[f"`{c}`"].alias(n) for c, n in names.items()]),
            {c: F.col(n).alias(c) for c, n in names.items()})


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep. Null and empty texts have no words
    and go. Each row is judged by its own text, so repeated rows stay or go together."""
    docs, columns = _named_apart(docs)
    return judged(docs, table(spark, folder, "labels")).where("kept").select(*columns.values())


def line_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that many of them share. A row that loses no
    line stays as it is, null texts too; ``n_chars`` follows the text."""
    types = dict(docs.dtypes)
    docs, columns = _named_apart(docs)
    less = F.col("lines.n_dropped") > 0
    text = F.when(less, F.col("lines.text")).otherwise(F.col("text"))
    columns["text"] = text.alias("text")
    if "n_chars" in columns:
        columns["n_chars"] = F.when(less, F.char_length(text).cast(types["n_chars"])).otherwise(
            columns["n_chars"]).alias("n_chars")
    return line_dedup.LineIndex.empty(spark).add(docs).drop_repeated(docs).select(*columns.values())


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.
    Rows without an id come last, rows with the same id in the order of their
    texts' hashes. All null and empty texts are one group."""
    docs, columns = _named_apart(docs)
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    row = ["doc_id", "text_hash"]
    first = (simhash.near_duplicates(docs, others=["text_hash"]).groupBy("group_code")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), *row)).alias("first"))
             .select(F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash")))
    return (docs.join(first, F.col("doc_id").eqNullSafe(F.col("id"))
                      & (F.col("text_hash") == F.col("hash")), "left_semi")
            .dropDuplicates(row).select(*columns.values()))


def benchmark_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat the benchmark. Null and empty texts repeat
    nothing and stay, as do repeated rows."""
    docs, columns = _named_apart(docs)
    found = decontaminate.find_passages(docs, table(spark, folder, "benchmark"))
    return found.where(~decontaminate.is_contaminated()).select(*columns.values())


def encoding_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document (little-endian unsigned 32-bit integers), and
    whether decoding them gives back its text. Null and empty texts have no ids."""
    both = bpe_matrix.encode_and_decode(F.col("text"), tokenizer("byte_bpe_multi_50k.tiktoken"))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select("doc_id", "text", both.alias("b")).select(
        "doc_id", "b.ids", (F.octet_length("b.ids") / 4).cast("bigint").alias("n_tokens"),
        (F.col("b.decoded") == text).alias("restored"))


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_stage),
    ("near-duplicates", near_duplicate_stage),
    ("benchmark decontamination", benchmark_stage),
    ("token ids", encoding_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage over the ``documents`` table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
