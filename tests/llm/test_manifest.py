"""Proofs lead to the root that a plain recursive tree gives, whatever the blocks' size."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidepool.llm import manifest

FIELDS = ["doc_id", "source", "text"]


def plain_digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return plain_digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes):
    """The root, and the siblings on the way to it for every node."""
    around, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    around[leaf] += [nodes[j] for j in run if j != i]
        nodes, below = [plain_digest(*(nodes[i] for i in run)) for run in runs], [sum((below[i] for i in run), []) for run in runs]
    return nodes[0], around


def plain_manifest(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        leaves = sorted(((r[0] is not None, r[0] or 0, plain_leaf(r)) for r in rows if r[1] == source))
        trees[source] = leaves, *plain_tree([leaf for *_, leaf in leaves])
    root, above = plain_tree([trees[s][1] for s in sources])
    return sorted((leaf, subroot, root, plain_digest(*around, *above[k]))
                  for k, s in enumerate(sources) for leaves, subroot, all_around in [trees[s]]
                  for (*_, leaf), around in zip(leaves, all_around))


@pytest.mark.parametrize("height", [1, 2, 8])
def test_equals_plain_tree(spark, height):
    rng = random.Random(height)
    sizes = {"b": 100, None: 5, "é": 1, "": 3, "z": 28, "a": 9, "Z": 10, "🙂": 2, "single": 1, "￿": 27}
    rows = [(rng.randrange(-10 ** 18, 10 ** 18), s, rng.choice([None, "", "text\n", "é" * 50])) for s, n in sizes.items() for _ in range(n)]
    rows += [(None, "b", "no id"), (7, "b", "twice"), (7, "b", "twice"), (7, "b", "other")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(5)
    docs = docs.selectExpr("*", "1 as place", "2 as node", "3 as tree", "4 as n", "5 as claimed")
    found = manifest.manifest(docs, FIELDS, height=height).select(
        "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("proof")), 256).alias("proof"),
        manifest.folded(F.col("leaf"), F.col("proof")).alias("again")).collect()
    assert sorted(tuple(r)[:4] for r in found) == plain_manifest(rows)
    assert all(r.again == r.root for r in found)


def test_changed_rows_are_found(spark):
    rows = [(i, "ab"[i % 2], f"line {i}\nend") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    other = F.when(F.col("doc_id") == 3, F.lit("changed")).otherwise(F.col("text"))
    found = manifest.manifest(docs, FIELDS, claimed=manifest.leaf_digest(["doc_id", "source", other]))
    wrong = found.where(manifest.folded(F.col("claimed"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [3]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_smallest_tables(spark, rows):
    found = manifest.manifest(spark.createDataFrame(rows, "doc_id bigint, source string, text string"), FIELDS).collect()
    assert [(r.leaf, r.root, r.proof) for r in found] == [(plain_leaf(r), plain_leaf(r), []) for r in rows]
