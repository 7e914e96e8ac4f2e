"""The similarity groups equal those of comparing all pairs of documents."""

import random
import re

import pytest

from tidepool.llm import jaccard
from tidepool.operators.graph import connected_components


def brute(docs, percent, size):
    def shingles(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(own[i:i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()
    sets = [(i, shingles(t)) for i, t in docs]
    group = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if i < j and a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return sorted((i, len(s), group[i]) for i, s in sets)


def made_up(seed):
    rng = random.Random(seed)
    docs = []
    passage = [rng.choice("abcdefgh") * 3 for _ in range(30)]
    for _ in range(14):
        base = [rng.choice("stuvwxyz") + str(rng.randrange(30)) for _ in range(rng.choice([1, 4, 5, 9, 12, 25, 60, 150, 300]))]
        if rng.random() < 0.4:
            base += passage
        for _ in range(rng.choice([1, 2, 12, 30])):
            words = list(base)
            for _ in range(rng.randrange(7)):
                at = rng.randrange(len(words) + 1)
                words[at:at + rng.randrange(2)] = [rng.choice("stuv") + str(rng.randrange(30))] * rng.randrange(2)
            docs.append(" ".join(words))
    docs += ["", None, "  \n", "One", "one", "ONE \t", "É é", "é é", "a\x00b c"]
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("seed, bucket", [(1, 10 ** 6), (2, 400), (3, 2000)])
def test_equals_all_pairs(spark, monkeypatch, seed, bucket):
    monkeypatch.setattr(jaccard, "POSTINGS_PER_BUCKET", bucket)
    docs = made_up(seed)
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)
    got = jaccard.similarity_groups(frame.selectExpr("*", "1 as digest"), 80, 5)
    assert sorted(tuple(r) for r in got.collect()) == brute(docs, 80, 5)


def test_no_documents(spark):
    assert jaccard.similarity_groups(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("id as a", "id + 1 as b")
    assert {r.component for r in connected_components(edges, "a", "b").collect()} == {0}
