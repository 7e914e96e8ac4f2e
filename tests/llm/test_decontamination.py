"""Benchmark passages found through the index equal those of a plain scan over all words."""

import random
import re
import tracemalloc

import numpy as np

from tidepool.llm import decontamination
from tidepool.llm.decontamination import build_index, contamination, find, phrases

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, size):
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            terms = words(item)
            n = min(size, len(terms))
            for k in range(len(terms) - n + 1 if n else 0):
                for p in range(len(own) - n + 1):
                    if own[p:p + n] == terms[k:k + n]:
                        hit.update(range(p, p + n))
                        found.add(str(item_id))
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(out, key=repr)


def test_equals_plain_scan(spark):
    rng = random.Random(5)
    vocabulary = ["a", "b", "C", "Été", "x9", "lang", "kK", "日本"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([0, 1, 3, 4, 6, 9, 30])] + [(7, None), (8, "--"), (5, "b C a")]
    docs = [(i, text(rng.randrange(60))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "!!"), (3, items[6][1]), (203, f"{items[4][1]} {items[6][1]} " * 3)]
    got = contamination(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
                        spark.createDataFrame(items, "item_id bigint, text string"), 4)
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got.collect()], key=repr) == brute(docs, items, 4)


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "red fast car"), (2, "red very fast car"), (3, "car red"), (4, "red"), (5, "fast car")],
                                 "doc_id bigint, text string")
    wanted = phrases(spark.createDataFrame([(9, "red fast car")], "item_id bigint, text string"), 3)
    index = build_index(docs)
    assert {r.doc_id for r in find(index, wanted).collect()} == {1}
    assert {r.doc_id for r in find(index, wanted, slop=1).collect()} == {1, 2}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, segment int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert contamination(docs, items).collect() == []
    one = spark.createDataFrame([(1, "a b", 0)], "doc_id bigint, text string, segment int")
    assert [(r.n_words, r.n_hit) for r in contamination(one, items).collect()] == [(2, 0)]


def test_repeated_words_take_little_memory():
    """An item and a document of one repeated word: a place for every word, tested in blocks."""
    term = np.array([5], np.uint64)
    tracemalloc.start()
    row, start = decontamination._lookup(term, np.array([40_000]), np.arange(40_000, dtype=np.uint32), np.full((50, 10), term), 0)
    assert tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()
    assert len(row) == 50 * (40_000 - 9) and start.max() == 39_990


def test_repeated_words(spark):
    docs = spark.createDataFrame([(1, "la " * 5000 + "end"), (2, "la la la")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "la " * 800), (8, "la la la end")], "item_id bigint, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontamination.contamination(docs, items).collect()}
    assert found == {1: (5001, 5001, ["7", "8"]), 2: (3, 0, [])}


def test_search_holds_few_segments_and_starts_no_other_workers(spark, monkeypatch):
    search = decontamination._search

    def watched(*block):
        run, most = search(*block), decontamination.SEGMENTS_AT_ONCE

        def checked(batch):
            assert batch.num_rows <= most
            return batch
        return lambda batches: run(map(checked, batches))

    monkeypatch.setattr(decontamination, "_search", watched)
    # Made-up texts of a segment each, in one file.
    docs = spark.range(5).selectExpr("id AS doc_id", "concat(repeat('filler ', 160000), 'passage ', id) AS text").coalesce(1)
    items = spark.createDataFrame([(1, "passage 3")], "item_id long, text string")
    assert [r.doc_id for r in contamination(docs, items).where("contaminated").collect()] == [3]
    plan = find(build_index(docs), phrases(items, 10))._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and "LogicalRDD" not in plan
