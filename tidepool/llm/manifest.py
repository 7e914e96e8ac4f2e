"""Merkle manifest of a dataset: one root for all rows and a short proof for each.

Rows are leaves of one tree per group (a corpus' source, say), and the groups' roots
are leaves of the tree above. Every ``ARITY`` neighbours become their parent; a last
run of fewer does too, even of one.

Trees grow by appending. Each append opens a partial proof (its witness); whenever a
run of siblings is complete, the proofs of all leaves below it get the siblings'
digests. A tree too long for one task is cut into aligned blocks, whose roots are
appended to the next tier in the same way, so no task holds more than one block of leaves.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.storage import stored
from tidepool.operators.keys import join_null_safe

ARITY = 3
PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(columns: list[str | Column]) -> Column:
    """SHA-256 over the columns in a row: ``-`` for null, else the UTF-8 length, a colon and the value as text."""
    def part(c):
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in a row, from the leaf's level up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


class Subtree(NamedTuple):
    digest: str
    first: int
    last: int


class GrowingTree:
    """Takes leaves one after the other and keeps the proof of each up to date.

    ``height`` is fixed for blocks of a longer tree and None for a whole one, which ends
    at a single node.
    """

    def __init__(self, height: int | None = None):
        self.height, self.size = height, 0
        self.open: list[list[Subtree]] = [[]]  # the incomplete run of siblings at each level
        self.proofs: list[list[tuple[str, str]]] = []

    def append(self, leaf: str) -> None:
        self.proofs.append([])
        self._add(0, Subtree(leaf, self.size, self.size + 1))
        self.size += 1

    def _add(self, level: int, node: Subtree) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == ARITY and level != self.height:
            self._close(level)

    def _close(self, level: int) -> None:
        """Make the open siblings of a level one parent and extend the proofs below them."""
        run, self.open[level] = self.open[level], []
        for i, node in enumerate(run):
            step = "".join(s.digest for s in run[:i]), "".join(s.digest for s in run[i + 1:])
            for proof in self.proofs[node.first:node.last]:
                proof.append(step)
        self._add(level + 1, Subtree(digest(*(s.digest for s in run)), run[0].first, run[-1].last))

    def finish(self) -> str:
        """Close the runs that are still open and return the root; a tree needs a leaf."""
        level = 0
        while level != self.height and (self.height is not None or len(self.open[level]) != 1 or any(self.open[level + 1:])):
            if self.open[level]:
                self._close(level)
            level += 1
        return self.open[level][0].digest


def _grown(table: pa.Table, height: int) -> tuple[pa.Table, GrowingTree, str]:
    """A block's nodes in order, and their tree with its root."""
    table = table.sort_by("place")
    tree = GrowingTree(height if table["n"][0].as_py() > ARITY ** height else None)
    for node in table["node"].to_pylist():
        tree.append(node)
    return table, tree, tree.finish()


def _tiers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes of many trees, then the roots of their blocks, and so on up to one root per tree.

    ``nodes`` has ``tree``, ``place`` (from 0 on), ``n`` (the tree's number of nodes) and ``node``, the digest.
    """
    size = ARITY ** height
    block = F.floor(F.col("place") / size)

    def root(table: pa.Table) -> pa.Table:
        table, _, node = _grown(table, height)
        first = table.slice(0, 1)
        return pa.table({"tree": first["tree"], "place": first["block"], "n": first["n"], "node": [node]})

    tiers, longest = [nodes.withColumn("block", block)], nodes.agg(F.max("n")).first()[0] or 0
    while len(tiers) == 1 or longest > 1:
        tops = tiers[-1].select("tree", "block", "place", "n", "node").groupBy("tree", "block").applyInArrow(
            root, "tree bigint, place bigint, n bigint, node string")
        tiers.append(stored(tops.withColumn("n", F.ceil(F.col("n") / size)), "block-roots").withColumn("block", block))
        longest = -(-longest // size)
    return tiers


def _steps(proofs: list[list[tuple[str, str]]]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, proofs)]).astype(np.int32)
    flat = [step for proof in proofs for step in proof]
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
        [pa.array([step[k] for step in flat], pa.string()) for k in (0, 1)], names=["before", "after"]))


def _extension(kept: list[str], height: int):
    """The proofs of one block's nodes, followed by that of the block's root."""
    def run(nodes: pa.Table, parent: pa.Table) -> pa.Table:
        nodes, tree, _ = _grown(nodes, height)
        higher = [(step["before"], step["after"]) for step in parent["proof"][0].as_py()]
        return nodes.select(kept).append_column("proof", _steps([proof + higher for proof in tree.proofs]))
    return run


def _with_proofs(tiers: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The lowest tier with proofs that go on above the trees' roots by ``above``: ``tree, proof``."""
    above = above.select("tree", F.lit(0).cast("bigint").alias("place"), "proof")
    for tier in tiers[-2::-1]:
        kept = [c for c in tier.columns if c not in ("block", "n", "node")]
        schema = T.StructType([*(tier.schema[c] for c in kept), T.StructField("proof", PROOF)])
        above = tier.groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(_extension(kept, height), schema)
    return above


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``tree`` (a number per value of the column, ascending with it), ``place`` within it and ``n``, its rows.

    Rows are sorted by ranges, so the rows of one tree spread over many tasks; only a
    count per range and tree is put in order as a whole.
    """
    ordered = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    ordered = stored(ordered.withColumn("_seq", F.monotonically_increasing_id()), "ordered-leaves")
    ordered = ordered.withColumn("_range", F.shiftright("_seq", 33))
    spans = ordered.groupBy(tree, "_range").agg(F.min("_seq").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(tree)
    spans = spans.select(tree, "_range", "_first", (F.sum("_rows").over(whole.orderBy("_range")) - F.col("_rows")).alias("_before"),
                         F.min("_first").over(whole).alias("tree"), F.sum("_rows").over(whole).alias("n"))
    return join_null_safe(ordered, spans, [tree, "_range"], "inner").withColumn(
        "place", F.col("_before") + F.col("_seq") - F.col("_first")).drop("_seq", "_range", "_first", "_before")


def manifest(docs: DataFrame, fields: list[str], id_col: str = "doc_id", group_col: str = "source",
             claimed: Column | None = None, height: int = 8) -> DataFrame:
    """Prove that every row belongs to the dataset: ``doc_id, leaf, claimed, subroot, root, proof``.

    Leaves are digests of ``fields`` (see ``leaf_digest``), in ascending order of id within
    their group; a null id or group comes first, rows of one id follow by digest, and equal
    rows are separate leaves. ``proof`` leads from the leaf over the group's ``subroot`` to the
    ``root`` (see ``folded``). ``claimed`` is a digest to check against the proof later, say of
    another copy of the row; by default the leaf itself. An empty table has no rows. A task
    grows blocks of ``height`` levels, 6,561 leaves by default; the result does not depend on it.
    """
    leaf = leaf_digest(fields)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(group_col).alias("group"), leaf.alias("node"),
                       (leaf if claimed is None else claimed).alias("claimed"))
    # Stored before sorting, which reads its input twice.
    leaves = _numbered(stored(rows, "leaves"), "group", ["doc_id", "node"]).withColumn("leaf", F.col("node"))
    tiers = _tiers(leaves, height)
    subroots = tiers[-1].select(F.col("tree").alias("subtree"), "node", F.lit(0).alias("all"))
    top = _tiers(_numbered(subroots, "all", ["subtree"]).drop("all"), height)
    above = _with_proofs(top, top[-1].select("tree", F.array().cast(PROOF).alias("proof")), height)
    root = [r["node"] for r in top[-1].select("node").collect()]
    tiers[0] = tiers[0].join(tiers[-1].select("tree", F.col("node").alias("subroot")), "tree")
    proven = _with_proofs(tiers, above.select(F.col("subtree").alias("tree"), "proof"), height)
    return proven.select("doc_id", "leaf", "claimed", "subroot", F.lit(root[0] if root else None).cast("string").alias("root"), "proof")
