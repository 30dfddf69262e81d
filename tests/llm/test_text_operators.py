"""Text operators against brute-force versions on small built rows, which
include nulls, empty texts, repeated rows and columns with clashing names."""

import base64
import collections
import os
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carbonlake.llm import (bpe_matrix, decontaminate, gray_index, line_dedup, quality_rules,
                            sharding, simhash, substring_dedup, token_count, token_files, toxicity)
from carbonlake.llm.cuckoo import CuckooFilter, Full

SCHEMA = ("doc_id BIGINT, text STRING, lines STRING, rest INT, found INT, statistics INT, "
          "id INT, anchor INT, key INT, size INT, shard INT, h INT, component_id INT, label INT")
FILL = ("x",) + (1,) * 11
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SPACES = " \t\n\x0b\x0c\r"


def frame(spark, docs):
    """Rows (doc_id, text) with further columns named like the operators' own."""
    return spark.createDataFrame([(i, t, *FILL) for i, t in docs], SCHEMA)


@pytest.fixture(scope="module")
def docs():
    r = random.Random(3)
    some = lambda n: "".join(r.choice("abcdefgh é\n") for _ in range(n))
    shared, line = some(900), "A line that stands in very many documents, word for word."
    rows = [(1, shared), (2, some(50) + shared[100:700] + some(99)), (3, some(300) + shared[:399]),
            (4, some(10) + shared[10:410] + some(500)), (5, "a" * 3000), (6, "ab" * 700),
            (7, some(5) + "a" * 450), (8, None), (9, ""), (10, shared), (11, " \n\n "),
            (12, "De asga " * 200), (None, shared[:600]), (None, some(800)), (14, shared),
            (14, shared), (15, "x<|endoftext|> it's  two\t\n words\x1c \x85!")]
    rows += [(20 + k, f"{some(30)}\n {line.upper() if k % 2 else line}\t\n{some(60)}")
             for k in range(9)]
    return rows


def test_benchmark_passages(spark, docs):
    w = [f"w{i}" for i in range(40)]
    rows = docs + [(50, " ".join(w[:30]).upper()), (51, "x " + ", ".join(w[5:17]) + " y"),
                   (52, "say Two-Words!"), (53, " ".join(w[10:25] + w[:14]))]
    items = [(1, " ".join(w[:20])), (2, " ".join(w[8:30])), (3, "two words"), (4, None), (5, "!"),
             (3, "two words"), (None, "say")]
    bench = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    found = decontaminate.find_passages(frame(spark, rows), bench)
    got = collections.Counter(
        (r["doc_id"], r["n_words"], r["n"], tuple(r["items"])) for r in found.select(
            "doc_id", "found.n_words", decontaminate.n_hit().alias("n"), "found.items").collect())
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    want = collections.Counter()
    for doc, text in rows:
        have, hit, held = words(text), set(), set()
        for item, t in items:
            q = words(t)
            m = min(13, len(q))
            for i in range(len(q) - m + 1 if q else 0):
                for a in range(len(have) - m + 1):
                    if have[a:a + m] == q[i:i + m]:
                        hit.update(range(a, a + m))
                        held |= {str(item)} if item is not None else set()
        want[doc, len(have), len(hit), tuple(sorted(held))] += 1
    assert got == want
    assert sum(n for k, n in want.items() if k[2]) >= 4


def test_benchmark_in_several_passes(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c d e")], "doc_id INT, text STRING")
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(["a b", "b c", "e", "z"])],
                                  "item_id INT, text STRING")
    once = decontaminate.find_passages(docs, bench).select("found").collect()
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 25)
    assert decontaminate.find_passages(docs, bench).select("found").collect() == once
    assert once[0]["found"]["items"] == ["0", "1", "2"]


def _check_repeated_strings(df, docs):
    rest = substring_dedup.remove_repeated(df)
    got = collections.Counter((r["doc_id"], bytes(r["kept"])) for r in
                              rest.select("doc_id", "rest.kept").collect())
    n = substring_dedup.LENGTH
    texts = [(i, (t or "").encode()) for i, t in docs]
    seen = collections.Counter(t[a:a + n] for _, t in texts for a in range(len(t) - n + 1))
    want = collections.Counter()
    for i, t in texts:
        gone = {a + k for a in range(len(t) - n + 1) if seen[t[a:a + n]] > 1 for k in range(n)}
        want[i, bytes(b for a, b in enumerate(t) if a not in gone)] += 1
    assert got == want


def test_repeated_strings(spark, docs):
    _check_repeated_strings(frame(spark, docs), docs)


def test_repeated_strings_of_a_large_group(spark, monkeypatch):
    r = random.Random(5)
    some = lambda n: "".join(r.choice("abcdefgh") for _ in range(n))
    shared = some(450)
    docs = [(k, some(200) + shared[k // 2:] + some(200)) for k in range(30)]
    monkeypatch.setattr(substring_dedup, "GROUP", 8)
    _check_repeated_strings(frame(spark, docs), docs)


def _kept_lines(docs, least=5):
    key = lambda x: x.strip(SPACES).translate(LOWER)
    held = collections.defaultdict(set)
    for i, t in docs:
        for x in (t or "").split("\n"):
            if len(key(x)) >= line_dedup.LEAST_LENGTH:
                held[key(x)].add(i)
    last = {k: max(i for i in ids if i is not None) for k, ids in held.items() if len(ids) >= least}
    return collections.Counter(
        (i, "\n".join(x for x in (t or "").split("\n") if last.get(key(x), i) == i))
        for i, t in docs)


def _lines(index, docs):
    return collections.Counter((r[0], r[1]) for r in index.drop_repeated(docs)
                               .select("doc_id", "lines.text").collect())


def test_line_dedup_and_back(spark, docs):
    every = frame(spark, docs)
    index = line_dedup.LineIndex.empty(spark).add(every)
    assert _lines(index, every) == _kept_lines(docs)
    gone = [25, 26, 27, 28, 14]
    left = [(i, t) for i, t in docs if i not in gone]
    fewer = index.remove(spark.createDataFrame([(i,) for i in gone], "doc_id BIGINT"))
    assert _lines(fewer, frame(spark, left)) == _kept_lines(left)
    again = fewer.add(frame(spark, [(i, t) for i, t in docs if i in gone]))
    assert _lines(again, every) == _kept_lines(docs)


def test_cuckoo_filter():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2), dtype=np.uint64)
    f = CuckooFilter.for_keys(3000)
    f.add(keys[:3000])
    assert f.has(keys[:3000]).all() and f.has(keys[3000:]).mean() < 0.01
    f.remove(keys[:1500])
    g = CuckooFilter.from_bytes(f.to_bytes())
    assert g.has(keys[1500:3000]).all() and g.has(keys[:1500]).mean() < 0.01
    with pytest.raises(Full):
        CuckooFilter.for_keys(0).add(keys)


def _components(group, codes, bits):
    label = np.arange(len(codes))
    for i in range(len(codes)):
        for j in np.nonzero((group == group[i]) & (np.bitwise_count(codes ^ codes[i]) <= bits))[0]:
            label[label == label[j]] = label[i]
    return label


def _same_parts(a, b):
    return len(set(zip(a, b))) == len(set(a)) == len(set(b))


@pytest.mark.parametrize("n, groups", [(1, 1), (60, 4), (900, 300), (900, 1)])
def test_gray_index(n, groups):
    r = np.random.default_rng(n)
    codes = r.integers(0, 2**63, 1 + n // 20, dtype=np.uint64)[r.integers(0, 1 + n // 20, n)]
    for _ in range(4):
        codes = codes ^ (np.uint64(1) << r.integers(0, 64, n).astype(np.uint64))
    group = r.integers(0, groups, n)
    found = gray_index.linked_groups(group, codes, 4)
    assert _same_parts(found.tolist(), _components(group, codes, 4).tolist())


def test_near_duplicates(spark, docs, monkeypatch):
    base = " ".join(f"word{i}" for i in range(300))
    rows = docs + [(100 + k, base.replace(f"word{k} ", "other ")) for k in range(40)]
    monkeypatch.setattr(simhash, "PART", 16)   # the copies don't fit in one part
    got = simhash.near_duplicates(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    codes = np.array([r["fingerprint"] for r in got], np.int64).view(np.uint64)
    label = _components(np.zeros(len(codes)), codes, 4)
    first = {}
    for part, r in zip(label, got):
        if r["doc_id"] is not None:
            first[part] = min(first.get(part, r["doc_id"]), r["doc_id"])
    assert [first.get(part) for part in label] == [r["component_id"] for r in got]
    hashed = spark.sql("SELECT xxhash64('a b c d')").first()[0]    # also XXH64 with seed 42
    assert simhash.simhash("A b\tc d") == hashed % 2**64


def _tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_and_files(spark, docs):
    from tokenizers import Tokenizer

    path = _tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = lambda t: library.encode(t or "", add_special_tokens=False).ids
    df = frame(spark, docs)
    counts = df.select("doc_id", "text", token_count.token_count("text", path).alias("n")).collect()
    assert all(r["n"] == len(ids(r["text"])) for r in counts)

    folder = token_files.new_folder(spark)
    token_files.write_token_files(df, folder, path, end_id=2, files=3)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] or -1 for r in rows] == sorted(i or -1 for i, _ in docs)
    assert [r["start"] for r in rows] == [sum(x["n_tokens"] for x in rows[:k])
                                          for k in range(len(rows))]
    want = collections.Counter((i, (*ids(t), 2)) for i, t in docs)
    assert want == collections.Counter(
        (r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows)


def _encoder():
    with open(_tokenizer_file("byte_bpe_50k.json"), "rb") as f:
        return token_files.LibraryEncoder(f.read())


def test_the_library_gets_each_word_once():
    encoder, seen = _encoder(), []

    class Noted:
        model = encoder.model

        def tokenize(self, word):
            seen.append(word)
            return self.model.tokenize(word)

    encoder.model = Noted()
    for _ in range(2):
        encoder.encode(pa.array(["a grid, a grid.\nA grid", "a  grid", None, "a grid"]))
    assert sorted(seen) == sorted(["a", "Ġa", "Ġgrid", ",", ".", "Ċ", "A", "Ġ"])


def test_ids_are_those_of_the_library():
    r, encoder = random.Random(8), _encoder()
    some = ("ab cd  \n\n\t\r'sS'tlLvedm.,!?<|>0123½²ªº×÷éßǅʼĲ\xad \x85\x1c\x0b\0\u200b\u3000中文жя٣\U0001F600")
    texts = ["".join(r.choices(some, k=r.randrange(40))) for _ in range(5000)] + [
        "<|endoftext|>", "x <|endoftext|>y", "z" * 5000, " ", None]
    want = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    got = encoder.encode(pa.array(texts))
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [w.ids for w in want]


@pytest.mark.parametrize("most", [1, 2, 70_000, 2**33, 2**63])
def test_packed_ids(most):
    ids = np.random.default_rng(2).integers(0, most, 5000, dtype=np.uint64)
    ids[[7, 8, -1]] = 2**64 - 1     # too wide for a word
    for n in (0, 1, 8, 61, 5000):
        assert (token_files.unpack(token_files.pack(ids[:n]), n) == ids[:n]).all()


def test_matrix_encoding(spark, docs):
    import tiktoken

    path = _tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("test", pat_str=bpe_matrix.SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    rows = frame(spark, docs + [(60, "日本語のテキスト" * 50), (61, "aé½²③ 12a" * 9)])
    both = bpe_matrix.encode_and_decode(F.col("text"), path)
    for r in rows.select("text", both.alias("b")).select("text", "b.*").collect():
        text = r["text"] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert r["decoded"] == text.encode()
    back = rows.select("text", bpe_matrix.encode(F.col("text"), path).alias("i"))
    assert all(r[1] == (r[0] or "").encode() for r in
               back.select("text", bpe_matrix.decode(F.col("i"), path)).collect())


def test_long_words(monkeypatch):
    import tiktoken

    # A made-up vocabulary, in which merged tokens often form pairs of a lower rank.
    r = random.Random(5)
    tokens = [bytes([b]) for b in range(256)]
    while len(tokens) < 700:
        t = r.choice(tokens[97:100] + tokens[256:]) + r.choice(tokens[97:100] + tokens[256:])
        if t not in tokens and len(t) < 9:
            tokens.append(t)
    r.shuffle(tokens)
    ranks = {t: i for i, t in enumerate(tokens)}
    library = tiktoken.Encoding("test", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    lines = b"\n".join(base64.b64encode(t) + b" %d" % i for t, i in ranks.items())
    monkeypatch.setattr(bpe_matrix, "LONG", 1)
    encoder = bpe_matrix.MatrixEncoder(lines, r"\S+")
    words = ["".join(r.choices("abc", k=r.choice([2, 3, 9, 60, 900]))) for _ in range(600)]
    for word, ids in zip(words, encoder.encode(words)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(word)


def test_shards(spark, docs):
    r = random.Random(1)
    rows = docs + [(1000 + k, "copy" * 9 if k % 3 == 0 else "x" * r.randint(0, 90))
                   for k in range(3000)]
    got = sharding.assign_shards(frame(spark, rows), 7).collect()
    assert collections.Counter(x["doc_id"] for x in got) == collections.Counter(i for i, _ in rows)
    assert sum(x["size"] for x in got) == sum(len((t or "").encode()) + 8 for _, t in rows)
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for x in got:
        sizes[x["shard"]] += x["size"]
        slots[x["shard"]].append(x["slot"])
    assert len(sizes) == 7 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_text_statistics():
    r = random.Random(4)
    texts = [None, "", " \n ", "a # b\na # b\n\nc", "De " * 30, "x y z " * 4 + "q",
             *(" ".join(r.choice("ab") for _ in range(60)) for _ in range(20))]
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        n = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(8)}
        lines = [x for x in (t or "").split("\n") if x.strip(SPACES)]
        assert quality_rules.text_statistics(t)[:5] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_rules(spark):
    # Invented texts: every third one is full of marks and labelled as bad.
    r = random.Random(6)
    word = lambda: "".join(r.choice("aeioulnrst") for _ in range(r.randint(2, 8)))
    rows = [(k, " ".join(word() + ("###" if k % 3 == 0 else "") for _ in range(40)))
            for k in range(600)]
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(400)] + [(None, 0), (5, None)],
                                   "doc_id BIGINT, quality INT")
    rules = quality_rules.learn_rules(docs, labels)
    judged = docs.withColumn("statistics", quality_rules.statistics(F.col("text"))).select(
        "doc_id", quality_rules.rejected_by(rules).isNotNull().alias("bad")).where("doc_id >= 400")
    assert all(r["bad"] == (r["doc_id"] % 3 == 0) for r in judged.collect())
    assert quality_rules.learn_rules(docs, labels.limit(0)) == []


def test_toxicity(spark):
    # Invented texts with harmless stand-ins for insults, some of them disguised.
    r = random.Random(8)
    parts = ["ba", "ren", "to", "li", "sa", "mo", "ter", "ni"]
    word = lambda: "".join(r.choice(parts) for _ in range(r.randint(1, 3)))
    def text(k):
        w = [word() for _ in range(40)]
        return " ".join(w[:20] + (["grumble", "squints"] if k % 4 == 0 else []) + w[20:])
    docs = frame(spark, [(k, text(k)) for k in range(400)])
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)], "doc_id INT, toxic INT")
    model = toxicity.learn(docs, labels)
    assert "grumble" in model.lexicon
    probes = [("you grumble", 1), ("you grum8le!", 1), ("g r u m b l e", 1), ("gruuuumble", 1),
              ("g.r.u.m.b.l.e", 1), (None, 0), ("", 0), ("baren toli", 0), ("71@mail.test", 0),
              ("gr" + "u" * 60 + "mble", 1), ("baren,toli-" * 6 + "grumble,lisa", 1),
              ("<b>" + "toli_" * 9 + "gruuuumble</b>", 1), ("toli/" * 50 + "grum8le", 1),
              ("$quints,", 1), ("(squint$$!)", 1), ("s q u i n t $", 1), ("baren,toli-" * 9, 0)]
    got = spark.createDataFrame(probes, "text STRING, toxic INT").select(
        "text", "toxic", toxicity.toxicity(F.col("text"), model).alias("t")).collect()
    assert [(r["text"], int(r["t"]["score"] >= 0.5)) for r in got] == probes


def test_empty_tables(spark):
    docs = frame(spark, [])
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT")
    bench = spark.createDataFrame([], "item_id BIGINT, text STRING")
    path = _tokenizer_file("byte_bpe_50k.json")
    folder = token_files.new_folder(spark)
    token_files.write_token_files(docs, folder, path, end_id=2)
    model = toxicity.learn(docs, labels)
    results = [decontaminate.find_passages(docs, bench), substring_dedup.remove_repeated(docs),
               line_dedup.LineIndex.empty(spark).add(docs).drop_repeated(docs),
               simhash.near_duplicates(docs), sharding.assign_shards(docs, 3),
               token_files.read_token_files(spark, folder),
               docs.select(toxicity.toxicity(F.col("text"), model)),
               docs.select(token_count.token_count("text", path))]
    assert [r.count() for r in results] == [0] * len(results)
    assert quality_rules.learn_rules(docs, labels) == []


def test_pipeline(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "ids", "n_tokens", "restored"]
    assert 0.5 * docs.count() < out.count() < docs.count()
    assert out.select("doc_id").distinct().count() == out.count()
    assert out.where("restored").count() == out.count()


def test_pipeline_reports_lost_text(spark, monkeypatch):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.createDataFrame([(1, "some text"), (2, ""), (3, None)], "doc_id INT, text STRING")
    restored = lambda: {r["doc_id"]: r["restored"] for r in
                        pipeline.encoding_stage(spark, docs, "").collect()}
    assert restored() == {1: True, 2: True, 3: True}
    # A made-up fault: the encoder sees only a part of each text.
    whole = bpe_matrix.encode_and_decode
    monkeypatch.setattr(bpe_matrix, "encode_and_decode",
                        lambda text, *a: whole(F.substring(text, 1, 4), *a))
    assert restored() == {1: False, 2: True, 3: True}
