"""Operators against brute-force versions on small built rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from carbonlake.operators.dedup import first_wins
from carbonlake.operators.merge import absent_rows
from carbonlake.operators.ordered import max_before
from carbonlake.operators.quantiles import exact_quantiles
from carbonlake.operators.surrogate import dense_ids, dense_ids_by_number


def test_first_wins_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c", None]), i, rng.random()) for i in rng.sample(range(1000), 200)]
    df = spark.createDataFrame(rows, "k STRING, ord BIGINT, v DOUBLE")
    got = {r["k"]: (r["ord"], r["v"], r["n"]) for r in first_wins(df, "k", "ord", count_col="n").collect()}
    want = {}
    for k, o, v in rows:
        if k not in want or o < want[k][0]:
            want[k] = (o, v, 0)
    for k in want:
        want[k] = (want[k][0], want[k][1], sum(1 for r in rows if r[0] == k))
    assert got == want


def test_dense_ids_gap_free_in_order(spark):
    rng = random.Random(3)
    ids = rng.sample(range(10_000), 300)
    df = spark.createDataFrame([(i, "t" if i % 3 else "u") for i in ids], "lid BIGINT, part STRING")
    out = dense_ids_by_number(df, "seq", "lid", start=10, partition_by=["part"], bucket_width=37).collect()
    for part in ("t", "u"):
        mine = sorted((r["lid"], r["seq"]) for r in out if r["part"] == part)
        assert [s for _, s in mine] == list(range(11, 11 + len(mine)))


def test_dense_ids_hash_buckets_unique(spark):
    df = spark.range(500).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"))
    out = dense_ids(df, "n", [F.col("key")], [F.pmod(F.xxhash64("key"), F.lit(7))], start=100)
    ns = sorted(r["n"] for r in out.collect())
    assert ns == list(range(101, 601))


def test_max_before_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [(i, rng.randint(0, 1000)) for i in range(1, 400)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "o BIGINT, v BIGINT")
    got = {r["o"]: r["m"] for r in max_before(df, "o", "v", "m", bucket_width=13).collect()}
    ordered = sorted(rows)
    best = None
    for o, v in ordered:
        assert got[o] == best
        best = v if best is None else max(best, v)


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["x", "y", None]), float(rng.randint(0, 50))) for _ in range(301)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    for g in ("x", "y", None):
        vals = np.array([v for k, v in rows if k == g])
        assert got[g]["n"] == len(vals)
        assert abs(got[g]["p50"] - np.percentile(vals, 50)) < 1e-9
        assert abs(got[g]["p90"] - np.percentile(vals, 90)) < 1e-9


def test_absent_rows_null_semantics(spark):
    new = spark.createDataFrame([("a",), (None,), ("b",)], "k STRING")
    stored = spark.createDataFrame([("a",), (None,)], "k STRING")
    assert sorted(r["k"] or "-" for r in absent_rows(new, stored, "k").collect()) == ["-", "b"]
    assert [r["k"] for r in absent_rows(new, stored, "k", null_equal=True).collect()] == ["b"]


def test_exact_quantiles_hot_group_spans_slices(spark):
    # One group holds most rows; it is spread over several range slices.
    rng = random.Random(9)
    rows = [("hot", float(rng.randint(0, 10_000))) for _ in range(3000)]
    rows += [("cold", float(v)) for v in range(7)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9},
                                              slices=8).collect()}
    for g in ("hot", "cold"):
        vals = np.array([v for k, v in rows if k == g])
        assert got[g]["n"] == len(vals)
        assert abs(got[g]["p50"] - np.percentile(vals, 50)) < 1e-9
        assert abs(got[g]["p90"] - np.percentile(vals, 90)) < 1e-9
