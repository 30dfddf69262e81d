"""Each stage of the corpus pipeline on built rows: columns named like the
operators' own, rows without an id, repeated rows and empty tables."""

import collections

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

NAMES = ("lines", "kept", "statistics", "found", "text_hash", "id", "column_0", "a.b")
SCHEMA = "doc_id BIGINT, text STRING, n_chars INT, " + ", ".join(f"`{c}` STRING" for c in NAMES)
STAGES = dict(pipeline.STAGES[:-1])

LINE = "a line of more than forty characters that stands in many documents"
ITEM = " ".join(f"item{i}" for i in range(20))


def prose(k):
    """Different words for each ``k``."""
    return " ".join(f"{w}{k}" for w in "the quick brown fox jumps over one lazy dog while seven "
                    "grey cats sleep under an old wooden table near our house".split())


def rows_of(*docs):
    return [(i, t, None if t is None else len(t), *(f"{c} of {i}" for c in NAMES)) for i, t in docs]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM)], "item_id BIGINT, text STRING").write.parquet(f"{d}/benchmark.parquet")
    spark.createDataFrame([], "doc_id BIGINT, quality INT").write.parquet(f"{d}/labels.parquet")
    return d


def run(spark, folder, stage, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    out = STAGES[stage](spark, docs, folder)
    assert out.columns == docs.columns and out.dtypes == docs.dtypes
    return collections.Counter(tuple(r) for r in out.collect())


@pytest.mark.parametrize("stage", STAGES)
def test_empty_table(spark, folder, stage):
    assert not run(spark, folder, stage, [])


def test_quality(spark, folder):
    good = rows_of((1, prose(1)), (None, prose(2)), (3, prose(3)), (3, prose(3)))
    bad = rows_of((4, None), (5, ""), (6, "few words"), (7, "again and again " * 30))
    assert run(spark, folder, "quality rules", good + bad) == collections.Counter(good)


def test_lines(spark, folder):
    texts = [(k, f"{prose(k)}\n{LINE}") for k in range(1, 7)]
    same = rows_of((8, None), (9, ""), (None, prose(9)), (10, prose(10)), (10, prose(10)))
    want = rows_of(*[(k, prose(k)) for k in range(1, 6)], texts[5]) + same
    assert run(spark, folder, "line dedup", rows_of(*texts) + same) == collections.Counter(want)


def test_near_duplicates(spark, folder):
    first = rows_of((5, prose(5)), (None, prose(6)), (7, prose(7)), (7, prose(8)), (9, None))
    copies = rows_of((None, prose(5)), (8, prose(5)), (None, prose(6)), (7, prose(7)), (10, ""))
    assert run(spark, folder, "near-duplicates", first + copies) == collections.Counter(first)


def test_benchmark(spark, folder):
    clean = rows_of((1, prose(1)), (None, prose(2)), (3, None), (4, ""), (5, prose(5)), (5, prose(5)))
    copied = rows_of((6, f"{prose(6)} {ITEM}"), (None, ITEM.upper()))
    assert run(spark, folder, "benchmark decontamination", clean + copied) == collections.Counter(clean)
