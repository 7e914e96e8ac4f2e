"""The corpus pipeline drops bad, repeated and leaked documents, redacts secrets and keeps the rest."""

import os

import corpus_pipeline
from tidepool.llm.storage import stored


def test_stages_on_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).selectExpr("*", "1 as score", "'x' as digest")
    # A made-up password, a copy of a document, a passage of the benchmark, and rows without id, text or both.
    leaked = spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).first().text
    first = docs.where("lang = 'en' and n_chars > 2000").orderBy("doc_id").first()
    odd = [(9001, "the end password=abcdefabcdef99 of that and this " + first.text[900:1400]), (9002, leaked), (9003, first.text), (None, first.text), (9004, None),
           (9004, None), (None, None), (9005, "")]
    docs = docs.unionByName(spark.createDataFrame([(*x, None, None, 5, 1, "x") for x in odd], docs.schema))
    ids = []
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stored(stage(spark, docs, sf001), "stage")
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name != "tokens":
            assert docs.dtypes == before.dtypes
        if name == "secrets":
            assert "password=" not in docs.where("doc_id = 9001").first().text
    assert 9003 not in ids[1] and 9002 not in ids[2] and 9001 in ids[-1]
    assert ids[2] == ids[3] == ids[4] and len(ids[-1]) > 500


def test_short_benchmark_items_drop_no_document(spark, tmp_path):
    ten = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, "yes"), (2, ten), (3, "a b c d e f g h i")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "yes, of course"), (2, f"count {ten} yes"), (3, "a b c d e f g h i j"), (4, None)], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4}


def test_no_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf001), "stage")
        assert docs.count() == 0


def test_texts_under_one_id_are_judged_apart(spark, tmp_path):
    words = [" ".join(f"{name}{i}" for i in range(40)) for name in ("leak", "own", "other")]
    spark.createDataFrame([(1, words[0])], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(5, words[0]), (5, words[1]), (3, words[1]), (5, words[2]), (5, words[2])], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect())) == [(3, words[1]), (5, words[0]), (5, words[2])]
    kept = corpus_pipeline.drop_benchmark_passages(spark, kept, str(tmp_path))
    assert sorted(map(tuple, kept.collect())) == [(3, words[1]), (5, words[2])]
