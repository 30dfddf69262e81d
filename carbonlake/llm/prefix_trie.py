"""The trie of conversation prefixes, for computing shared context only once.

Conversations that begin with the same turns share a path from the root. Each
sequence of first turns is a node; its fingerprint is a product of one hash per
turn. Such products can be joined: the fingerprint of a conversation that takes
its first turns from another one follows from two stored products, so forked
conversations are never put together as text.

Equal fingerprints are not taken on trust. A node keeps a reference to its last
turn (the digest of role and text) and the fingerprint of its parent. If the
members of a node differ in either, all fingerprints are computed again with
another base.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carbonlake.llm.storage import stored

# Products are computed modulo this prime.
PRIME = (1 << 127) - 1
# Rows that share a key are spread over this many parts before they meet it.
PARTS = 64
# Positions of one conversation that are looked up together.
RUN = 4096
EMPTY = bytes(16)


def _base(turn: int) -> int:
    return pow(48271, turn + 9, PRIME)


def _number(product: bytes) -> int:
    return int.from_bytes(product, "big")


def _product(number: int) -> bytes:
    return (number % PRIME).to_bytes(16, "big")


# -- products of turns -------------------------------------------------------

def _running(base: int):
    """Position, product and bytes of each turn within its conversation, as far
    as the rows at hand go, which are sorted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, conv, place, value, total = TaskContext.get().partitionId(), None, 0, 0, 0
        for batch in batches:
            places, products, totals = [], [], []
            for c, ref, n in zip(*(batch[k].to_pylist() for k in ("conv", "ref", "n_bytes"))):
                if c != conv:
                    conv, place, value, total = c, 0, 0, 0
                place, total = place + 1, total + n
                value = (value * base + _number(ref[:16])) % PRIME
                places.append(place)
                products.append(_product(value))
                totals.append(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(places), pa.int64()), batch["conv"], batch["ref"],
                 batch["n_bytes"], pa.array(places, pa.int64()), pa.array(products, pa.binary()),
                 pa.array(totals, pa.int64())],
                ["part", "conv", "ref", "n_bytes", "place", "product", "total"])
    return run


def _joined(base: int, first: Column, length: Column, second: Column) -> Column:
    """The product of one sequence followed by another one of ``length`` turns."""
    @arrow_udf("binary")
    def join(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_product(_number(a) * pow(base, n, PRIME) + _number(b))
                            for a, n, b in zip(*(c.to_pylist() for c in batch))], pa.binary())

    return join(first, length, second)


def turn_products(turns: DataFrame, base: int) -> DataFrame:
    """(conv, place, ref, n_bytes, product, total): each turn with the product
    and the bytes of its conversation up to and including it.

    Rows are dealt by ranges, so a conversation may lie in many tasks. What goes
    on from an earlier task is added afterwards, from one row for each task."""
    order = ["conv", "turn", "role", "start", "ref"]
    sorted_turns = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    local = stored(sorted_turns.select("conv", "ref", "n_bytes").mapInArrow(
        _running(base), "part BIGINT, conv BIGINT, ref BINARY, n_bytes BIGINT, place BIGINT, "
                        "product BINARY, total BIGINT"), "turns")
    ends = local.groupBy("part").agg(
        F.min("conv").alias("first"),
        F.max(F.struct("conv", "place", "product", "total")).alias("end")).orderBy("part").collect()
    carried, before = [], None
    for part in ends:
        end = part["end"]
        if before and before[0] == part["first"]:
            carried.append((part["part"], *before))
            if end["conv"] == before[0]:
                value = _number(before[2]) * pow(base, end["place"], PRIME) + _number(end["product"])
                before = (before[0], before[1] + end["place"], _product(value),
                          before[3] + end["total"])
                continue
        before = (end["conv"], end["place"], bytes(end["product"]), end["total"])
    if not carried:
        return local.drop("part")
    earlier = local.sparkSession.createDataFrame(
        carried, "part BIGINT, conv BIGINT, places BIGINT, prefix BINARY, bytes BIGINT")
    both = local.join(F.broadcast(earlier), ["part", "conv"], "left")
    return stored(both.select(
        "conv", "ref", "n_bytes", (F.col("place") + F.coalesce("places", F.lit(0))).alias("place"),
        _joined(base, F.coalesce("prefix", F.lit(EMPTY)), F.col("place"), F.col("product"))
        .alias("product"), (F.col("total") + F.coalesce("bytes", F.lit(0))).alias("total")), "turns")


# -- forked conversations ----------------------------------------------------

def _spread_join(rows: DataFrame, keyed: DataFrame, keys: list[str], part: Column) -> DataFrame:
    """``rows`` beside the few rows of ``keyed`` with their key, if there are any.

    Those go once to each part of the rows first, then to the rows of the part.
    So a key that very many rows share doesn't end up in one task."""
    rows = rows.withColumn("__part", part)
    parts = rows.select(*keys, "__part").distinct().join(keyed, keys)
    return rows.join(parts, [*keys, "__part"], "left").drop("__part")


def paths(products: DataFrame, forks: DataFrame, base: int) -> DataFrame:
    """(conv, depth, node, parent, ref, n_bytes, before, ends): every prefix of
    every conversation, the empty one included.

    ``node`` and ``parent`` are fingerprints, ``before`` the bytes ahead of the
    last turn, ``ends`` whether the conversation goes no further."""
    most = forks.agg(F.max("head")).first()[0] or 0
    early = products.where(F.col("place") <= most)
    own = products.groupBy("conv").agg(F.max("place").alias("turns"))
    plan = own.join(forks, "conv", "left").select(
        "conv", "turns", F.coalesce("source", "conv").alias("source"),
        F.coalesce("head", F.lit(0)).alias("head"))
    # The first turns, as they stand in the source.
    taken = _spread_join(plan.where("head > 0"), early.withColumnRenamed("conv", "source"),
                         ["source"], F.pmod(F.xxhash64("conv"), F.lit(PARTS))).where(
        "place <= head").select("conv", "place", "ref", "n_bytes", "product", "total")
    head = taken.groupBy("conv").agg(F.max(F.struct("place", "product", "total")).alias("h"))
    # The product of the own turns that the head takes the place of.
    left_out = early.join(plan.select("conv", "head"), "conv").where("place = head").select(
        "conv", F.col("product").alias("cut"), F.col("total").alias("cut_bytes"))
    joints = stored(plan.join(head, "conv", "left").join(left_out, "conv", "left").select(
        "conv", "head", F.coalesce("h.place", F.lit(0)).alias("places"),
        F.coalesce("h.product", F.lit(EMPTY)).alias("prefix"),
        F.coalesce("h.total", F.lit(0)).alias("bytes"), F.coalesce("cut", F.lit(EMPTY)).alias("cut"),
        F.coalesce("cut_bytes", F.lit(0)).alias("cut_bytes"),
        (F.coalesce("h.place", F.lit(0)) + F.greatest(F.lit(0), F.col("turns") - F.col("head")))
        .alias("length")), "joints")

    @arrow_udf("binary")
    def rejoined(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([
                _product(_number(p) + (_number(new) - _number(old)) * pow(base, n, PRIME))
                for p, new, old, n in zip(*(c.to_pylist() for c in batch))], pa.binary())

    later = _spread_join(products, joints, ["conv"], F.floor(F.col("place") / RUN)).where(
        "place > head")
    grafted = later.select(
        "conv", (F.col("place") - F.col("head") + F.col("places")).alias("depth"),
        rejoined("product", "prefix", "cut", F.col("place") - F.col("head")).alias("node"),
        "ref", "n_bytes", (F.col("total") - F.col("cut_bytes") + F.col("bytes")).alias("total"),
        "length")
    heads = taken.join(joints.select("conv", "length"), "conv").select(
        "conv", F.col("place").alias("depth"), F.col("product").alias("node"), "ref", "n_bytes",
        "total", "length")
    root = joints.select("conv", F.lit(0).cast("bigint").alias("depth"), F.lit(EMPTY).alias("node"),
                         F.lit(EMPTY).alias("ref"), F.lit(0).cast("bigint").alias("n_bytes"),
                         F.lit(0).cast("bigint").alias("total"), "length")

    @arrow_udf("binary")
    def parents(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        back = pow(base, -1, PRIME)
        for nodes, refs in batches:
            yield pa.array([_product((_number(n) - _number(r[:16])) * back)
                            for n, r in zip(nodes.to_pylist(), refs.to_pylist())], pa.binary())

    return heads.unionByName(grafted).unionByName(root).select(
        "conv", "depth", "node", parents("node", "ref").alias("parent"), "ref", "n_bytes",
        (F.col("total") - F.col("n_bytes")).alias("before"),
        (F.col("depth") == F.col("length")).alias("ends"))


# -- nodes -------------------------------------------------------------------

def members_in_order(steps: DataFrame) -> DataFrame:
    """(depth, node, ends_sha256) for each node at which conversations end: the
    digest of their ids in ascending order, joined by commas.

    Ids are joined in runs first. A digest has to be computed in order, so the
    runs of one node pass through one task, which holds none of them back."""
    runs = (steps.where("ends").groupBy("depth", "node", F.floor(F.col("conv") / RUN).alias("run"))
            .agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",")
                 .alias("ids")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib
        at, state = None, None

        def done(keys: list[tuple], digests: list[str]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.binary()),
                 pa.array(digests, pa.string())], ["depth", "node", "ends_sha256"])

        for batch in batches:
            keys, found = [], []
            for depth, node, ids in zip(*(batch[c].to_pylist() for c in ("depth", "node", "ids"))):
                if (depth, node) == at:
                    state.update(b",")
                else:
                    if at:
                        keys.append(at)
                        found.append(state.hexdigest())
                    at, state = (depth, node), hashlib.sha256()
                state.update(ids.encode())
            yield done(keys, found)
        if at:
            yield done([at], [state.hexdigest()])

    return (runs.repartition("depth", "node").sortWithinPartitions("depth", "node", "run")
            .select("depth", "node", "ids")
            .mapInArrow(digests, "depth BIGINT, node BINARY, ends_sha256 STRING"))


def prefix_trie(turns: DataFrame, forks: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each distinct sequence of first turns (role and text).

    Columns: ``conv_id``, the smallest conversation that begins so; ``depth``,
    the number of turns; ``parent_conv_id``, the ``conv_id`` of the node one
    turn shorter (null for the root, the empty sequence); ``n_convs``, how many
    conversations begin so; ``n_children``; ``n_leaves``, the nodes without
    children below it, or itself; ``saved_tokens``, the bytes of text below and
    in it that need not be processed again; ``ends_sha256``, a digest of the
    conversations that end here.

    ``forks`` (conv, source, head) names conversations whose first ``head``
    turns are those of ``source`` (all, if it has fewer; none, if it doesn't
    exist); their own turns follow after the first ``head``.

    Turns come in the order of their number, null first; equal numbers are
    ordered by role, then the first 64 characters, then the digest. A null role
    or text is empty. Rows without a conversation take no part; of several forks
    of one conversation the first by source and head counts. An empty table has
    no nodes.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("bigint").alias("conv"), F.col(turn_col).alias("turn"),
        role.alias("role"), F.substring(text, 1, 64).alias("start"),
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
        .alias("ref"), F.octet_length(text).cast("bigint").alias("n_bytes"))
    if forks is None:
        forks = spark.createDataFrame([], "conv BIGINT, source BIGINT, head BIGINT")
    forks = (forks.groupBy("conv").agg(F.min(F.struct("source", "head")).alias("f"))
             .select("conv", "f.source", F.greatest("f.head", F.lit(0)).alias("head")))

    for attempt in count():
        base = _base(attempt)
        steps = stored(paths(turn_products(rows, base), forks, base), "prefixes")
        nodes = stored(steps.groupBy("depth", "node").agg(
            F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"),
            F.count_if("ends").alias("n_ends"), F.min("before").alias("before"),
            F.min("parent").alias("parent"),
            ((F.min("parent") == F.max("parent")) & (F.min("ref") == F.max("ref"))).alias("alike")),
            "nodes")
        if nodes.where("NOT alike").isEmpty():
            break

    # A conversation is the smallest member of its nodes from some depth on. Up to
    # there its text is saved; if its last node has no children, it is their leaf.
    firsts = (nodes.select("conv", "before", (F.col("n_convs") == F.col("n_ends")).alias("leaf"))
              .unionByName(steps.where("ends").select(
                  "conv", (F.col("before") + F.col("n_bytes")).alias("before"),
                  F.lit(False).alias("leaf")))
              .groupBy("conv").agg(F.min("before").alias("saved"), F.max("leaf").alias("leaf")))
    sums = (_spread_join(steps.select("conv", "depth", "node", "before"), firsts, ["conv"],
                         F.floor(F.col("depth") / RUN))
            .groupBy("depth", "node").agg(
                F.sum(F.greatest(F.lit(0), F.col("saved") - F.col("before"))).alias("saved_tokens"),
                F.count_if("leaf").alias("n_leaves")))
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("n_children"))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"),
                         F.col("conv").alias("parent_conv_id"))
    with_parent = _spread_join(nodes, above, ["depth", "parent"],
                               F.pmod(F.xxhash64("node"), F.lit(PARTS)))
    return (with_parent.join(sums, ["depth", "node"]).join(children, ["depth", "node"], "left")
            .join(members_in_order(steps), ["depth", "node"], "left")
            .select(F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256))
                    .alias("ends_sha256")))
