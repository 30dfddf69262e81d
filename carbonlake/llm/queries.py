"""The operators applied to the ``documents`` table of a landing folder.

Each function takes (spark, folder) and returns one row for each document,
with digests of what the operator gives, so that results of a whole corpus can
be compared between runs. Tokenizer files are looked up in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlake.llm import (bpe_matrix, decontaminate, line_dedup, quality_rules,
                            repeated_windows, sharding, simhash, substring_dedup, token_count,
                            token_files, toxicity)

SHARDS = 24
MOST_TOKENS = 1024
END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _bytes(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "found.n_words", decontaminate.n_hit().alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without long strings found elsewhere."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated(docs).select(
        "doc_id", _bytes().alias("n_bytes"), "rest.n_removed",
        F.size("rest.spans").cast("bigint").alias("n_spans"),
        F.sha2("rest.kept", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context window."""
    n = token_count.token_count("text", tokenizer("byte_bpe_50k.json"))
    return (table(spark, folder, "documents")
            .select("doc_id", _bytes().alias("n_bytes"), n.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that many documents hold."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    index = line_dedup.LineIndex.empty(spark).add(docs)
    return index.drop_repeated(docs).select(
        "doc_id", "lines.n_lines", "lines.n_dropped",
        F.sha2(F.col("lines.text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of each document."""
    return simhash.near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, table(spark, folder, "labels").where(~_held_out()))
    return (docs.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
                        toxicity.toxicity(F.col("text"), model).alias("t"))
            .select("doc_id", "held_out", "t.score")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a place in it for each document; shards are equal in bytes."""
    placed = sharding.assign_shards(table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    both = bpe_matrix.encode_and_decode(F.col("text"), tokenizer("byte_bpe_multi_50k.tiktoken"))
    return (table(spark, folder, "documents").select("doc_id", both.alias("b"))
            .select("doc_id", (F.octet_length("b.ids") / 4).cast("bigint").alias("n_tokens"),
                    F.sha2("b.ids", 256).alias("ids_sha256"),
                    F.sha2("b.decoded", 256).alias("decoded_sha256")))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with columns ``statistics``, ``base_failed`` and ``kept``."""
    rules = quality_rules.learn_rules(docs, labels)
    return (docs.withColumn("statistics", quality_rules.statistics(F.col("text")))
            .withColumn("base_failed", quality_rules.base_failed())
            .withColumn("kept", ~F.col("base_failed") & quality_rules.rejected_by(rules).isNull()))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether quality rules keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return judged(docs, table(spark, folder, "labels")).select(
        "doc_id", "statistics.n_words", "statistics.word_chars", "statistics.n_symbols",
        "statistics.n_dup_lines", "statistics.n_repeat_words", "base_failed", "kept")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as token-id files and reads every document back."""
    path = token_files.new_folder(spark)
    token_files.write_token_files(table(spark, folder, "documents"), path,
                                  tokenizer("byte_bpe_50k.json"), END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of words found elsewhere."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeated_windows.remove_repeated(docs).select(
        "doc_id", "rest.n_words", "rest.n_removed",
        F.sha2(F.col("rest.kept").cast("binary"), 256).alias("kept_sha256"))
