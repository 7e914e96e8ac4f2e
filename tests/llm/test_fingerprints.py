"""Fingerprints survive shifts and measure how much of a text another one holds."""

import random

import numpy as np

from tidepool.llm import fingerprints as fp


def text(seed, n):
    rng = random.Random(seed)
    return "".join(rng.choice("abcdefgh é日 ") for _ in range(n))


def test_insertion_keeps_later_chunks():
    base = text(1, 20_000)
    assert fp.containment(fp.fingerprint(base), fp.fingerprint("new start " + base)) > 0.98
    assert fp.containment(fp.fingerprint(base), fp.fingerprint(base[:10_000])) < 0.55
    assert 0.63 < fp.containment(fp.fingerprint(base), fp.fingerprint(text(2, 30_000) + base[:13_333])) < 0.7
    assert fp.containment(fp.fingerprint(base), fp.fingerprint(text(3, 20_000))) < 0.01


def test_chunks_cover_the_text_within_bounds():
    for n in (0, 1, 16, 17, 300, 5000):
        data = np.frombuffer(text(n, n).encode(), np.uint8)
        ends = fp.chunk_ends(data)
        sizes = np.diff([0, *ends])
        assert (ends[-1] if ends else 0) == len(data) and (sizes <= fp.MOST).all() and (sizes[:-1] >= fp.LEAST).all()


def test_blocks_do_not_show(monkeypatch):
    data = np.frombuffer(text(5, 5000).encode(), np.uint8)
    whole = fp.possible_ends(data)
    monkeypatch.setattr(fp, "BLOCK", 777)
    assert fp.possible_ends(data) == whole


def test_compare(spark):
    rows = [(1, "", None), (2, None, "x"), (3, "same", "same"), (4, "a" * 500_000, "a" * 500_000 + "b"), (5, "é" * 90, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    got = {r.doc_id: r for r in fp.compare(docs, "text", {"other": "fingerprint"}, ["doc_id"]).collect()}
    assert [got[i].near_other for i in (1, 2, 3, 5)] == [1.0, 0.0, 1.0, 0.0] and got[4].near_other > 0.9
    assert got[1].fingerprint == "" and len(got[5].fingerprint) % 16 == 0
    assert fp.compare(docs.limit(0), "text", {"other": "fingerprint"}, ["doc_id"]).collect() == []
