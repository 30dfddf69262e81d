"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

An anchor's positives are the rows of its own label that score best with it.
For each of them, the hard negatives are the best rows of other labels that
score below the positive, but not far below it. A score is the inner product of
two vectors of whole numbers.

Rows lie in blocks. A block sorts its rows once by every component. A search
reads these lists from the end that suits the sign of the anchor's component,
scores each row that it meets for the first time, and stops as soon as no row
further down the lists can score high enough to matter. Many anchors search a
block together: they read the lists to the same depth, a row that one of them
meets is scored with all in one matrix product, and each leaves the search when
its own threshold allows. The best rows of each block then compete for the best
of all, so no result depends on the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonlake.llm.storage import stored

# Rows sorted and searched together, and anchors that visit them together.
BLOCK = 4096
# Entries read from each sorted list before the first look at the threshold.
FIRST_READ = 64
# Anchors of one label that search a block together, to bound the table of scores.
TOGETHER = 512
# Beyond every score.
FAR = 1 << 62

_ROW = "struct<id: bigint, label: bigint, v: array<double>>"


def exact(vectors: np.ndarray, others: np.ndarray) -> type:
    """The fastest number type whose inner products of these vectors are exact."""
    if not vectors.size or not others.size:
        return np.float32
    most = float(np.abs(vectors).max()) * float(np.abs(others).max()) * vectors.shape[1]
    for kind, limit in ((np.float32, 1 << 24), (np.float64, 1 << 53), (np.int64, 1 << 62)):
        if most < limit:
            return kind
    raise OverflowError("the scores of these vectors don't fit 64 bits")


class SortedLists:
    """The rows of a block, in ascending order of each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, order, 0).T.copy()
        self.order = order.T.copy()

    def best(self, anchor: np.ndarray, windows: list[tuple[float, float]], k: int,
             skip: np.ndarray) -> list[list[tuple[int, int]]]:
        """``search`` for one anchor: a list of (score, id) for each window."""
        low, high = np.array(windows, float).T
        _, window, scores, ids = self.search(anchor[None], low[None], high[None], k, skip)
        return [[(int(s), int(i)) for s, i in zip(scores[window == w], ids[window == w])]
                for w in range(len(windows))]

    def search(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
               skip: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, window, score, id): the first ``k`` rows in each anchor's windows,
        higher scores first, then smaller ids; rows in ``skip`` don't count. A row of
        ``low`` and ``high`` holds the lowest and highest scores of one anchor's windows."""
        n, (m, width) = len(self.ids), low.shape
        low, high = low.astype(anchors.dtype), high.astype(anchors.dtype)
        unseen, going = ~skip, np.arange(m)
        found = (going[:0], going[:0], anchors[:0, 0], self.ids[:0])
        read, step = 0, FIRST_READ
        while len(going) and unseen.any():
            a = anchors[going]
            until = min(n, read + step)
            met = np.full(n, until == n)
            met[self.order[(a > 0).any(0), n - until:n - read]] = True
            met[self.order[(a < 0).any(0), read:until]] = True
            rows = np.flatnonzero(met & unseen)
            read, step = until, 2 * step
            unseen[rows] = False
            if len(rows):
                i, window, scores, row = _highest(a @ self.vectors[rows].T, low[going], high[going], k)
                found = _cut([np.concatenate(x) for x in zip(
                    found, (going[i], window, scores, self.ids[rows[row]]))], width, k)
            # No row that is still unseen scores more than this.
            threshold = (np.maximum(a, 0) @ self.values[:, n - read]
                         + np.minimum(a, 0) @ self.values[:, read - 1])[:, None]
            group = found[0] * width + found[1]
            full = (np.bincount(group, minlength=m * width) == k).reshape(m, width)
            last = np.zeros(m * width, anchors.dtype)
            last[group] = found[2]      # of equal groups the last score stays
            can_change = (threshold >= low[going]) & ~(
                full[going] & (threshold < last.reshape(m, width)[going]))
            going = going[can_change.any(1)]
        return found


def _highest(scores: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
    """(anchor, window, score, column) of the scores in each window down to its
    ``k``-th highest. ``scores`` has a row for each anchor."""
    bars = low.copy()
    for i, ordered in enumerate(np.sort(scores, axis=1)):
        end = np.searchsorted(ordered, high[i], "right")
        # A window below all scores gets a bar above it.
        bars[i] = np.maximum(low[i], ordered[np.where(end > 0, np.maximum(end - k, 0), -1)])
    i, column = np.nonzero((scores >= bars.min(1)[:, None]) & (scores <= high.max(1)[:, None]))
    score = scores[i, column]
    row, window = np.nonzero((score[:, None] >= bars[i]) & (score[:, None] <= high[i]))
    return i[row], window, score[row], column[row]


def _cut(found: list[np.ndarray], width: int, k: int) -> tuple[np.ndarray, ...]:
    """The first ``k`` of each anchor and window, in order."""
    anchor, window, scores, ids = found
    order = np.lexsort((ids, -scores, window, anchor))
    group = (anchor * width + window)[order]
    kept = order[np.arange(len(order)) - np.searchsorted(group, group) < k]
    return anchor[kept], window[kept], scores[kept], ids[kept]


def _columns(rows: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = rows.values
    ids, labels = (values.field(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
    return ids, labels, values.field("v").flatten().to_numpy().reshape(len(ids), -1)


def _by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each label with the places of at most ``TOGETHER`` anchors that have it."""
    for label in np.unique(labels):
        places = np.flatnonzero(labels == label)
        for start in range(0, len(places), TOGETHER):
            yield label, places[start:start + TOGETHER]


def _positives(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, anchors in zip(batch["rows"], batch["anchors"]):
                (ids, labels, v), (a_ids, a_labels, a) = _columns(rows), _columns(anchors)
                kind = exact(v, a)
                v, a, lists = v.astype(kind), a.astype(kind), {}
                for label, some in _by_label(a_labels):
                    if label not in lists:
                        same = labels == label
                        lists = {label: SortedLists(ids[same], v[same])}
                    every = np.full((len(some), 1), FAR)
                    # One more than wanted, for the anchor itself may be among them.
                    i, _, scores, found = lists[label].search(
                        a[some], -every, every, k + 1, np.zeros(len(lists[label].ids), bool))
                    own = a_ids[some][i]
                    other = found != own
                    yield _batch(anchor=own[other], score=scores[other], id=found[other])
    return search


def _negatives(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, anchors, windows in zip(batch["rows"], batch["anchors"], batch["windows"]):
                (ids, labels, v), (a_ids, a_labels, a) = _columns(rows), _columns(anchors)
                kind = exact(v, a)
                v, a = v.astype(kind), a.astype(kind)
                lists, wanted = SortedLists(ids, v), _table(windows.values)
                for label, some in _by_label(a_labels):
                    i, window, scores, found = lists.search(
                        a[some], wanted["low"][some], wanted["high"][some], k, labels == label)
                    at = some[i]
                    yield _batch(anchor=a_ids[at], positive=wanted["positive"][at, window],
                                 positive_score=wanted["score"][at, window], score=scores, id=found)
    return search


def _table(windows: pa.ListArray) -> dict[str, np.ndarray]:
    """The fields of each anchor's windows, one row for each anchor. Rows are
    filled up with windows that hold no score."""
    lengths, fields = windows.value_lengths().to_numpy(), windows.flatten()
    there = np.arange(lengths.max(initial=0)) < lengths[:, None]
    table = {}
    for name, filler in (("positive", 0), ("score", 0), ("low", FAR), ("high", -FAR)):
        table[name] = np.full(there.shape, filler)
        table[name][there] = fields.field(name).to_numpy()
    return table


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({n: pa.array(c.astype(np.int64)) for n, c in columns.items()})


def _first(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _down(hundredths: Column) -> Column:
    """A hundredth of a whole number, rounded down."""
    return ((hundredths - F.pmod(hundredths, F.lit(100))) / 100).cast("bigint")


def mine(vectors: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5, negatives: int = 3,
         low: int = 50, high: int = 95, scale: int = 256, id_col: str = "vec_id",
         label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score):
    the first ``negatives`` rows of other labels for each of the first
    ``positives`` rows of an anchor's label, among those that score from ``low``
    to ``high`` percent of the positive's score.

    Anchors are the rows whose id meets the condition ``is_anchor``.
    Components are multiplied by ``scale`` and rounded down. Higher scores come
    first, then smaller ids. Rows without an id, label or vector, or with a
    component that is null, infinite or no number, take no part. Of rows with
    the same id only the one that sorts first by label, then vector, counts.
    Shorter vectors are filled up with zeros. A positive without a negative in
    its range gives no row, and neither does one that scores below zero.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    clean = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).cast("array<double>").alias("v")).where(
            F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull()
            & F.forall("v", finite))
    size = clean.agg(F.count(F.lit(1)), F.count_if(is_anchor(F.col("id"))),
                     F.max(F.size("v"))).first()
    blocks, groups, width = -(-size[0] // BLOCK), -(-size[1] // BLOCK), size[2] or 0
    # Doubles beyond 2^53 are whole numbers, and too large for ``floor`` from 2^63.
    whole = F.transform("v", lambda x: F.when(F.abs(x * scale) < 2.0 ** 53,
                                              F.floor(x * scale).cast("double")).otherwise(x * scale))
    filled = F.concat(whole, F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v")))
    grouped = (clean.withColumn("v", filled)
               .groupBy(F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))).alias("block"))
               .agg(F.array_sort(F.collect_list(F.struct("id", "label", "v"))).alias("all")))
    once = F.filter("all", lambda r, i: (i == 0) | (F.get("all", i - 1)["id"] != r["id"]))
    rows = stored(grouped.select("block", once.cast(f"array<{_ROW}>").alias("rows")), "vectors")
    anchors = stored(
        rows.select(F.explode("rows").alias("a")).where(is_anchor(F.col("a.id")))
        .select("a", F.pmod(F.xxhash64(F.lit(7), "a.id"), F.lit(max(groups, 1))).alias("group")),
        "anchors")

    def meet(named: DataFrame) -> DataFrame:
        """Every group of anchors beside every block of rows. There is no key to
        shuffle by, so blocks are not copied for each group."""
        return rows.select("rows").crossJoin(named)

    near = meet(anchors.groupBy("group").agg(F.collect_list("a").alias("anchors")))
    best = _first(near.select("rows", "anchors").mapInArrow(
        _positives(positives), "anchor BIGINT, score BIGINT, id BIGINT"), ["anchor"], positives)
    score = F.col("score")
    windows = stored(best.groupBy("anchor").agg(F.collect_list(F.struct(
        F.col("id").alias("positive"), "score", (-_down(-score * low)).alias("low"),
        _down(score * high).alias("high"))).alias("windows")), "positives")
    both = (anchors.join(windows, F.col("a.id") == F.col("anchor"))
            .groupBy("group").agg(F.collect_list(F.struct("a", "windows")).alias("x"))
            .select(F.col("x.a").alias("anchors"), F.col("x.windows").alias("windows")))
    hard = _first(meet(both).select("rows", "anchors", "windows").mapInArrow(
        _negatives(negatives), "anchor BIGINT, positive BIGINT, positive_score BIGINT, "
                               "score BIGINT, id BIGINT"), ["anchor", "positive"], negatives)
    return hard.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"),
                       F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                       "positive_score", F.col("score").alias("negative_score"))
