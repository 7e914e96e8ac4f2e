"""Targets equal those of repeated resharing, and every queue is taken up to its target."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidepool.llm import mixing


def reshared(sizes, weights, most=3):
    """Share by weight, cut at the most, share the excess by weight, until nothing is above."""
    target, full = dict.fromkeys(sizes, 0.0), set()
    rest = float(sum(sizes.values()))
    while rest > 1e-6 and len(full) < len(sizes):
        open_weight = sum(w for s, w in weights.items() if s not in full)
        for s in sizes.keys() - full:
            target[s] += rest * weights[s] / open_weight
        rest = 0.0
        for s in sizes.keys() - full:
            if target[s] >= most * sizes[s]:
                rest += target[s] - most * sizes[s]
                target[s] = float(most * sizes[s])
                full.add(s)
    return target


def test_words_near_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "QUEUE_ROWS", 50)
    rng = random.Random(5)
    sources = ["a"] * 300 + ["B"] * 3 + ["b"] * 20 + [None] * 30 + ["é"] * 10 + ["\U0001F642"] * 2 + ["empty"]
    rows = [(rng.randrange(-2 ** 63, 2 ** 63), s, " ".join(["word\x0b"] * (0 if s == "empty" else rng.choice([0, 1, 5, 40, 3000 if s == "a" else 7]))))
            for s in sources]
    rows += [(None, "a", None), (5, "b", "twice here"), (5, "b", "twice here")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").selectExpr("*", "1 as size", "2 as target", "3 as row")
    found = mixing.mixed_words(docs).collect()
    again = mixing.mixed_words(docs.repartition(7)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again)) and len(found) == len(rows)
    words = lambda text: len((text or "").split())
    assert sorted((str(r.doc_id), r.size) for r in found) == sorted((str(i), words(t)) for i, _, t in rows)

    sizes = defaultdict(int)
    for _, source, text in rows:
        sizes[source] += words(text)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    target = reshared(sizes, {s: i % 3 + 1 for i, s in enumerate(names)})
    source_of = {i: s for i, s, _ in rows}
    taken = defaultdict(int)
    for r in found:
        source = source_of[r.doc_id]
        taken[source] += r.taken
        assert r.source_size == sizes[source] and r.target == pytest.approx(target[source])
        assert 0 <= r.taken <= 3 * r.size
    for source in names:
        assert taken[source] == pytest.approx(target[source], abs=1)


def test_order_keeps_weights_throughout(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, "x").otherwise("y").alias("source"), F.lit(10).alias("size"))
    sources = spark.createDataFrame([("x", 10_000, 1), ("y", 30_000, 1)], "source string, source_size bigint, weight int")
    rows = mixing.mix(docs, mixing.source_targets(sources, budget=20_000)).collect()
    assert [r.finish for r in rows] == sorted(r.finish for r in rows)
    assert sum(r.taken for r in rows) == 20_000
    for part in range(0, 2000, 200):
        assert abs(sum(r.doc.source == "x" for r in rows[part:part + 200]) - 100) <= 1
    assert [r.doc.doc_id for r in rows if r.doc.source == "y"][:50] != sorted(r.doc.doc_id for r in rows if r.doc.source == "y")[:50]


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "a", "one word more")]])
def test_smallest_tables(spark, rows):
    found = mixing.mixed_words(spark.createDataFrame(rows, "doc_id bigint, source string, text string")).collect()
    assert [(r.doc_id, r.taken) for r in found] == [(i, len((t or "").split())) for i, _, t in rows]
