"""Quality rules: a decision list learned from labelled documents.

Sequential covering: a rule grows by the threshold condition that best
separates the rejected documents left, and is pruned on rows it was not grown
on. A rule that holds there is added to the list, what it covers is set aside,
and the next one is grown. The list becomes an ordered Spark CASE expression
over plain text statistics, so it can be read, reviewed and edited.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carbonlake.llm.batches import small, strings

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
WINDOW = 8            # words of a repeated passage
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_distinct_words", "n_capitals", "n_marks")
CAPITALS = bytes(range(65, 91))
MARKS = b"!?.,;:"

# What rules may test: shares, so that a threshold means the same at any length.
MEASURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_lines_per_line": ("n_dup_lines", "n_lines"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of ``WINDOW`` words that occur twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    step = 1
    while step < WINDOW:   # hashes of 2, 4 and 8 words
        h = (h[:-step] ^ (h[:-step] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + h[step:]
        step *= 2
    order = np.argsort(h)
    same = h[order[1:]] == h[order[:-1]]
    if not same.any():
        return 0
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return int((np.cumsum(change) > 0).sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip(SPACES)]
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    return (len(words), len(text or "") - without(SPACES), without(SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), len(set(words)),
            without(CAPITALS), without(MARKS))


def statistics(text: Column) -> Column:
    """STRUCT of ``STATISTICS`` (BIGINT) of a text column. Words are separated
    by ASCII white space; a null text has none and counts as zeros."""

    @arrow_udf(f"struct<{', '.join(f'{s}: bigint' for s in STATISTICS)}>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small(batches):
            rows = np.array([text_statistics(t) for t in strings(texts)], np.int64)
            yield pa.StructArray.from_arrays(
                [pa.array(rows[:, i]) for i in range(len(STATISTICS))], list(STATISTICS))

    return measure(text)


def base_failed(s: str = "statistics", least_words: int = 20, most_repeated: int = 30) -> Column:
    """Documents no list needs to judge: too short, or over ``most_repeated``
    percent of the words in repeated passages."""
    n = F.col(f"{s}.n_words")
    return (n < least_words) | (100 * F.col(f"{s}.n_repeat_words") > most_repeated * n)


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        v = rows[self.measure].to_numpy()
        return v > self.threshold if self.above else v <= self.threshold

    def column(self, s: str) -> Column:
        part, whole = (F.col(f"{s}.{c}").cast("double") for c in MEASURES[self.measure])
        v = F.when(whole > 0, part / whole).otherwise(0.0)
        return v > self.threshold if self.above else v <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule], initial=True) \
        & np.ones(len(rows), bool)


def _precision(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> float:
    covered = _covers(rule, rows)
    return (bad & covered).sum() / (covered.sum() + 1)


def _grow(rows: pd.DataFrame, bad: np.ndarray, most_conditions: int) -> Rule:
    rule: Rule = ()
    inside = np.ones(len(rows), bool)
    while len(rule) < most_conditions and (bad & inside).any() and (~bad & inside).any():
        p, n = (bad & inside).sum(), (~bad & inside).sum()
        before, best, gain = math.log2(p / (p + n)), None, 0.0
        for m in MEASURES:
            v = rows[m].to_numpy()
            for t in np.unique(np.quantile(v[bad & inside], np.linspace(0, 1, 21))):
                for above in (True, False):
                    c = Condition(m, above, float(np.nextafter(t, -np.inf)) if above else float(t))
                    got = c.holds(rows) & inside
                    p1, n1 = (bad & got).sum(), (~bad & got).sum()
                    if p1 and (g := p1 * (math.log2(p1 / (p1 + n1)) - before)) > gain:
                        best, gain = c, g
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(rows)
    return rule


def learn(rows: pd.DataFrame, bad: np.ndarray, least_precision: float = 0.9,
          least_covered: int = 5, most_conditions: int = 3, most_rules: int = 12) -> list[Rule]:
    """Rules that reject, in order. ``rows`` holds ``MEASURES``; a third of
    them is kept apart to prune each rule and to decide whether it stays."""
    apart = np.random.default_rng(0).permutation(len(rows)) % 3 == 0
    grown, pruned = rows[~apart], rows[apart]
    bad_g, bad_p = bad[~apart], bad[apart]
    rules: list[Rule] = []
    while len(rules) < most_rules and bad_g.sum() >= least_covered:
        rule = _grow(grown, bad_g, most_conditions)
        while len(rule) > 1:
            shorter = max((rule[:i] + rule[i + 1:] for i in range(len(rule))),
                          key=lambda r: _precision(r, pruned, bad_p))
            if _precision(shorter, pruned, bad_p) < _precision(rule, pruned, bad_p):
                break
            rule = shorter
        covered = _covers(rule, pruned)
        if not rule or (bad_p & covered).sum() < least_covered \
                or _precision(rule, pruned, bad_p) < least_precision * covered.sum() / (covered.sum() + 1):
            break
        rules.append(rule)
        keep_g, keep_p = ~_covers(rule, grown), ~covered
        grown, bad_g, pruned, bad_p = grown[keep_g], bad_g[keep_g], pruned[keep_p], bad_p[keep_p]
    return rules


def rejected_by(rules: list[Rule], s: str = "statistics") -> Column:
    """INT: the place of the first rule that holds, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for i in range(len(rules), 0, -1):
        holds = [c.column(s) for c in rules[i - 1]]
        condition = holds[0]
        for h in holds[1:]:
            condition = condition & h
        out = F.when(condition, F.lit(i)).otherwise(out)
    return out


def labelled_measures(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
                      text_col: str = "text", sample: int = 10_000) -> pd.DataFrame:
    """``MEASURES`` and the label of at most ``sample`` labelled documents,
    chosen by a hash of their id. Rows without id or label are left out."""
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
              .where("id IS NOT NULL AND label IS NOT NULL").dropDuplicates(["id"])
              .orderBy(F.xxhash64("id"), "id").limit(sample))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id")   # at most `sample` rows
            .select("id", "label", statistics(F.col("text")).alias("s"))
            .select("id", "label", "s.*").toPandas()
            .sort_values(["id"]).reset_index(drop=True))
    for name, (part, whole) in MEASURES.items():
        rows[name] = rows[part] / rows[whole].where(rows[whole] > 0, np.inf)
    return rows


def learn_rules(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                sample: int = 10_000, **limits) -> list[Rule]:
    """Rules from documents whose label is 0 (reject) or 1. Without labelled
    rows there are no rules, and nothing is rejected."""
    rows = labelled_measures(docs, labels, label_col, sample=sample)
    return learn(rows, rows["label"].to_numpy() == 0, **limits) if len(rows) else []
