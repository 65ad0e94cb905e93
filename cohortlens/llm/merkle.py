"""A Merkle manifest of a dataset, kept as an append log in postorder.

Leaves stand in a fixed order, and every ``RUN`` neighbours have one parent.
Builders each take an aligned stretch of leaves and write its nodes in the order
in which they become complete: a parent follows its last child. Where a node
lies then follows from the sizes of complete subtrees alone, so the siblings
that prove a leaf are read by address, without an index.

The parents of the stretches are the leaves of the next tier, and so on up to
one root a tree. The trees' roots are the leaves of a last tree, whose root
vouches for the whole dataset.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.shared import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Children of a node, and levels that one builder adds.
RUN, LEVELS = 16, 2
STRETCH = RUN**LEVELS
PATH = "array<struct<before: string, after: string>>"


def parent(children: list[str]) -> str:
    """SHA-256 of the children's digests, taken as text one after another."""
    return hashlib.sha256("".join(children).encode()).hexdigest()


def height(n_leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while RUN**levels < n_leaves:
        levels += 1
    return levels


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes over ``leaves`` in the order in which they become complete."""
    log, runs = [], [[] for _ in range(levels + 1)]
    for node in leaves:
        log.append(node)
        runs[0].append(node)
        level = 0
        while level < levels and len(runs[level]) == RUN:
            log.append(parent(runs[level]))
            runs[level].clear()
            level += 1
            runs[level].append(log[-1])
    for level in range(levels):
        if runs[level]:
            log.append(parent(runs[level]))
            runs[level + 1].append(log[-1])
    return log


def log_place(level: int, i: int, n_leaves: int) -> int:
    """Where the log of ``n_leaves`` has node ``i`` of a level: behind the nodes
    complete before its first leaf, at the end of its own subtree."""
    first = i * RUN**level
    own = min(RUN**level, n_leaves - first)
    before = sum(first // RUN**k for k in range(LEVELS + 1))
    return before + sum(-(-own // RUN**k) for k in range(level + 1)) - 1


def log_paths(log: list[str], n_leaves: int, levels: int) -> list[list[dict[str, str]]]:
    """For each leaf its siblings in the log, from the lowest level up."""
    steps = []
    for level in range(levels):
        n = -(-n_leaves // RUN**level)
        nodes = [log[log_place(level, i, n_leaves)] for i in range(n)]
        runs = [nodes[i - i % RUN : i - i % RUN + RUN] for i in range(n)]
        steps.append([{"before": "".join(r[: i % RUN]), "after": "".join(r[i % RUN + 1 :])} for i, r in enumerate(runs)])
    return [[steps[level][i // RUN**level] for level in range(levels)] for i in range(n_leaves)]


def sized(value: Column) -> Column:
    """A value as its length in UTF-8 bytes, a colon and its text; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over the sized values. No two different rows read alike."""
    return F.sha2(F.concat(*map(sized, values)).cast("binary"), 256)


def proof_digest(path: Column) -> Column:
    """SHA-256 over all siblings of a path, lowest level first."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["before"], p["after"])), "").cast("binary"), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, p: F.sha2(F.concat(p["before"], node, p["after"]).cast("binary"), 256))


def in_order(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, from 0 within each ``tree`` by ``order``, and
    ``n_leaves`` of the tree. Rows are numbered where the sort leaves them; only
    counts per tree and partition are added up."""
    dealt = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    rows = written(dealt.withColumn("__row", F.monotonically_increasing_id()).withColumn("__part", F.shiftright("__row", 33)), "leaf-order")
    parts = rows.groupBy(tree, "__part").agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    of_tree = Window.partitionBy(tree)
    before = F.sum("__n").over(of_tree.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__n")
    parts = parts.select(tree, "__part", (before - F.col("__first")).alias("__shift"), F.sum("__n").over(of_tree).alias("n_leaves"))
    return rows.join(parts, [tree, "__part"]).withColumn("place", F.col("__row") + F.col("__shift")).drop("__row", "__part", "__shift")


def build_tiers(leaves: DataFrame) -> list[DataFrame]:
    """The logs over ``tree, place, n_leaves, digest``, lowest tier first: one
    row per stretch with ``tree, stretch, n_leaves`` (of its tree in the tier),
    its ``log`` and the log's last node, ``root``."""

    def build(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        n = table.column("n_leaves")[0].as_py()
        log = append_log(table.column("digest").to_pylist(), LEVELS if n > STRETCH else height(n))
        return pa.table({"tree": [key[0].as_py()], "stretch": [key[1].as_py()], "n_leaves": [n], "log": pa.array([log], pa.list_(pa.string())), "root": [log[-1]]})

    most = leaves.agg(F.max("n_leaves")).first()[0] or 0
    tiers = []
    while True:
        stretches = leaves.select("tree", F.floor(F.col("place") / STRETCH).alias("stretch"), "place", "n_leaves", "digest").groupBy("tree", "stretch")
        tiers.append(written(stretches.applyInArrow(build, "tree string, stretch long, n_leaves long, log array<string>, root string"), "merkle-log"))
        if most <= STRETCH:
            return tiers
        most = -(-most // STRETCH)
        leaves = tiers[-1].select("tree", F.col("stretch").alias("place"), F.ceil(F.col("n_leaves") / STRETCH).alias("n_leaves"), F.col("root").alias("digest"))


def descend(tier: DataFrame, above: DataFrame) -> DataFrame:
    """``tree, place, path`` of every leaf of a tier: its siblings in its own
    stretch, then ``above``, the path of the stretch (``tree, stretch, path``)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                n = min(STRETCH, r["n_leaves"] - r["stretch"] * STRETCH)
                paths = [p + r["path"] for p in log_paths(r["log"], n, LEVELS if r["n_leaves"] > STRETCH else height(n))]
                columns = [pa.array([r["tree"]] * n, pa.string()), pa.array(range(r["stretch"] * STRETCH, r["stretch"] * STRETCH + n), pa.int64()), pa.array(paths, PATH_TYPE)]
                yield pa.RecordBatch.from_arrays(columns, names=["tree", "place", "path"])

    return tier.join(above, ["tree", "stretch"]).mapInArrow(work, f"tree string, place long, path {PATH}")


PATH_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def with_proofs(leaves: DataFrame, tree: str = "source", order: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """Every row of ``leaves`` with ``subroot`` of its tree, ``root`` of the whole
    table, and ``path``: per level the siblings before and after it, up to ``root``.

    The rows with one value of ``tree`` are a tree of their own, null included,
    ordered by ``order`` (null first), then by ``digest``. The trees are ordered
    by name, null first. Rows equal in both are interchangeable: each gets
    a path of its own. An empty table stays empty; columns named like the new
    ones are replaced, others pass unchanged.
    """
    rows = leaves.drop("subroot", "root", "path")
    # A name never starts as the null tree does, and bytes keep their order.
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    kept = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("kept")
    hashed = written(rows.select(name.alias("tree"), F.col(order).alias("__order"), F.col(digest).alias("digest"), kept), "leaves")
    placed = written(in_order(hashed, "tree", ["__order", "digest"]).drop("__order"), "placed-leaves")
    tiers = build_tiers(placed)
    subroots = written(in_order(tiers[-1].select(F.lit("all").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")), "tree", ["name"]), "subroots")
    top = build_tiers(subroots)
    root = top[-1].first()
    above = top[-1].select("tree", "stretch", F.array().cast(PATH).alias("path"))
    for tier in reversed(top):
        above = descend(tier, above)
    trees = subroots.join(above, ["tree", "place"]).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "path")
    above = trees.select("tree", F.lit(0).cast("long").alias("stretch"), "path")
    for tier in reversed(tiers[1:]):
        above = descend(tier, above).withColumnRenamed("place", "stretch")
    lowest = tiers[0].join(above, ["tree", "stretch"]).join(trees.select("tree", "subroot"), "tree")

    def prove(rows: pa.Table, logs: pa.Table) -> pa.Table:
        rows, r = rows.sort_by("place"), logs.to_pylist()[0]
        levels = LEVELS if r["n_leaves"] > STRETCH else height(r["n_leaves"])
        paths = [p + r["path"] for p in log_paths(r["log"], rows.num_rows, levels)]
        return pa.table({"kept": rows.column("kept"), "subroot": pa.array([r["subroot"]] * rows.num_rows), "path": pa.array(paths, PATH_TYPE)})

    schema = placed.select("kept", F.lit("").alias("subroot"), F.array().cast(PATH).alias("path")).schema
    proven = placed.withColumn("stretch", F.floor(F.col("place") / STRETCH)).groupBy("tree", "stretch").cogroup(lowest.groupBy("tree", "stretch")).applyInArrow(prove, schema)
    return proven.select("kept.*", "subroot", F.lit(root and root["root"]).alias("root"), "path")
