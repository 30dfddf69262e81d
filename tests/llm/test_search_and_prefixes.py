"""Hard negatives, conversation prefixes and repeated passages against
brute-force versions on small built rows, odd ones included."""

import collections
import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carbonlake.llm import hard_negatives, prefix_trie, repeated_windows

VECTORS = "vec_id BIGINT, label INT, embedding ARRAY<FLOAT>, rows INT, anchors INT, score STRING"


def _negatives(rows, anchor, k_near=5, k_hard=3):
    """Every score computed, for (id, label, whole-number vector) rows."""
    out, dot = [], lambda a, b: sum(x * y for x, y in zip(a, b))
    for i, label, v in rows:
        if not anchor(i):
            continue
        order = sorted(((-dot(v, w), j, other) for j, other, w in rows if j != i))
        near = [(-s, j) for s, j, other in order if other == label][:k_near]
        for score, j in near:
            hard = [(n, -s) for s, n, other in order
                    if other != label and 50 * score <= -100 * s <= 95 * score][:k_hard]
            out += [(i, j, rank, n, score, s) for rank, (n, s) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 16])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    r = random.Random(5)
    rows = [(i, r.choice([0, 0, 1, 2]), [r.choice([-1.0, 0.0, .5, .25, r.random()]) for _ in range(6)])
            for i in range(90)]
    rows += [(100 + i, 1, rows[7][2]) for i in range(5)] + [(110, 0, [0.0] * 6), (120, 2, [1.0, .5])]
    odd = [(130, None, [1.0] * 6), (131, 1, None), (132, 1, [1.0, None]), (133, 1, [math.nan] * 6),
           (134, 1, [math.inf] * 6), (None, 1, [1.0] * 6), rows[3]]
    df = spark.createDataFrame([(*x, 1, 2, "s") for x in rows + odd], VECTORS)
    got = hard_negatives.mine(df, lambda i: i % 10 == 0).collect()
    whole = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows]
    assert sorted(map(tuple, got)) == _negatives(whole, lambda i: i % 10 == 0) != []


def test_search_stops_early_with_the_same_result():
    r = np.random.default_rng(1)
    vectors = np.floor(r.normal(size=(4000, 3)) * 100).astype(np.float32)
    vectors[:4] *= 50
    lists = hard_negatives.SortedLists(np.arange(4000), vectors)
    reads = []

    class Counting(np.ndarray):
        def __getitem__(self, rows):
            reads.append(len(rows))
            return np.asarray(self)[rows]

    lists.vectors = vectors.view(Counting)
    anchor = vectors[0]
    got = lists.best(anchor, [(-np.inf, np.inf)], 2, np.zeros(4000, bool))[0]
    scores = vectors @ anchor
    assert got == [(int(scores[i]), int(i)) for i in np.lexsort((np.arange(4000), -scores))[:2]]
    assert sum(reads) < 1000


def test_anchors_search_together_with_the_same_result():
    r = np.random.default_rng(2)
    vectors = np.floor(r.normal(size=(2000, 8)) * 3).astype(np.float32)
    vectors[50] = 0
    ids, skip, reads = np.arange(2000) * 3, np.arange(2000) % 5 == 0, []
    lists = hard_negatives.SortedLists(ids, vectors)

    class Counting(np.ndarray):
        def __getitem__(self, rows):
            reads.append(len(rows))
            return np.asarray(self)[rows]

    lists.vectors = vectors.view(Counting)
    low, high = np.tile([[-40, 10, 5]], (100, 1)), np.tile([[20, 10, 4]], (100, 1))
    found = lists.search(vectors[:100], low, high, 3, skip)
    assert sum(reads) <= 1600       # no row is read again for another anchor
    want = []
    for a, scores in enumerate(vectors[:100] @ vectors.T):
        order = [i for i in np.lexsort((ids, -scores)) if not skip[i]]
        for w in range(3):
            inside = [i for i in order if low[a, w] <= scores[i] <= high[a, w]][:3]
            want += [(a, w, scores[i], ids[i]) for i in inside]
    assert list(zip(*found)) == want


def test_no_vectors(spark):
    df = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine(df, lambda i: i % 10 == 0).collect() == []


# Made-up chat turns.
TURNS = "conv_id BIGINT, turn INT, role STRING, text STRING, node STRING, depth INT"


def _trie(rows, forks):
    turns = collections.defaultdict(list)
    for c, t, role, text in rows:
        if c is not None:
            turns[c].append((t is not None, t or 0, role or "", text or ""))
    turns = {c: [x[2:] for x in sorted(v)] for c, v in turns.items()}
    full = {c: tuple(turns.get(forks[c][0], [])[:forks[c][1]] + v[forks[c][1]:]) if c in forks
            else tuple(v) for c, v in turns.items()}
    members = collections.defaultdict(list)
    for c, v in full.items():
        for d in range(len(v) + 1):
            members[v[:d]].append(c)
    nodes = []
    for node, m in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(x) == len(n) + 1 and x[:len(n)] == n for x in below)]
        ends = ",".join(str(c) for c in sorted(m) if len(full[c]) == len(node))
        nodes.append((min(m), len(node), min(members[node[:-1]]) if node else None, len(m),
                      len(children), len(leaves),
                      sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=str)


def test_prefix_trie(spark):
    r = random.Random(2)
    rows = [(c, t, "user" if t % 2 else "bot", r.choice(["hi", "é", "why?", ""]))
            for c in range(40) for t in range(r.randrange(1, 7))]
    rows += [(50, None, None, None), (50, 1, "user", "hi"), (50, 1, "user", "hi"), (50, 1, "bot", "hi"),
             (None, 1, "user", "lost"), (-3, 0, "bot", "hi")] + [(60, t, "user", "x") for t in range(300)]
    forks = {c: (r.choice([0, 7, 50, 60, 99]), r.randrange(0, 9)) for c in range(0, 40, 2)}
    df = spark.createDataFrame([(*x, "n", 1) for x in rows], TURNS)
    plan = spark.createDataFrame([(c, *f) for c, f in forks.items()], "conv BIGINT, source BIGINT, head INT")
    assert sorted(map(tuple, prefix_trie.prefix_trie(df, plan).collect()), key=str) == _trie(rows, forks)
    assert sorted(map(tuple, prefix_trie.prefix_trie(df).collect()), key=str) == _trie(rows, {})
    assert prefix_trie.prefix_trie(df.limit(0)).collect() == []


def test_equal_fingerprints_of_different_turns_are_noticed(spark, monkeypatch):
    """With base 1 the order of turns makes no difference to a fingerprint."""
    used, bases = [], [1, 48271]
    monkeypatch.setattr(prefix_trie, "_base", lambda turn: used.append(turn) or bases[turn])
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (2, 0, "user", "b"), (2, 1, "user", "a")]
    df = spark.createDataFrame([(*x, "n", 1) for x in rows], TURNS)
    got = prefix_trie.prefix_trie(df).collect()
    assert used == [0, 1]
    assert sorted(map(tuple, got), key=str) == _trie(rows, {})


DOCS = "doc_id BIGINT, text STRING, rest INT, part INT, slice INT, maybe STRING"


@pytest.mark.parametrize("windows", [4 << 20, 50])
def test_repeated_passages(spark, monkeypatch, windows):
    monkeypatch.setattr(repeated_windows, "RANGE_WINDOWS", windows)
    r = random.Random(8)
    some = lambda n: [r.choice("abcdefghijklmnopqrstuvwxyz") + str(r.randrange(99)) for _ in range(n)]
    shared = some(80)
    texts = [" ".join(shared), "\n\t".join(some(20) + shared[10:60] + some(9)), " ".join(shared[:34]),
             " ".join(some(5) + shared[3:38]), "x " * 90, None, "", " \n ", "é ü " * 40, "long" * 9000,
             " ".join(shared), " ".join(some(400))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[1]), (3, texts[3])]
    df = spark.createDataFrame([(*x, 1, 2, 3, "m") for x in rows], DOCS).repartition(3)
    got = repeated_windows.remove_repeated(df, result="left")
    assert got.columns == [*df.columns, "left"]
    length = repeated_windows.LENGTH
    words = [(i, (t or "").encode().split()) for i, t in rows]
    times = collections.Counter(tuple(w[k:k + length]) for _, w in words for k in range(len(w) - length + 1))
    want = []
    for i, w in words:
        gone = {j for k in range(len(w) - length + 1) if times[tuple(w[k:k + length])] > 1
                for j in range(k, k + length)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
        want.append((i, len(w), len(gone), kept))
    assert sorted(map(tuple, got.select("doc_id", "left.*").collect()), key=str) == sorted(want, key=str)
    assert repeated_windows.remove_repeated(df.where(F.lit(False))).collect() == []
