"""Held-out accuracy of the compression classifiers on labelled documents, and odd rows."""

import os

from pyspark.sql import functions as F

from tidepool.llm import language, quality, queries


def test_language_held_out_accuracy(spark, sf001):
    lang = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    rows = queries.document_languages(spark, sf001).join(lang, "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) > 0.95 * len(rows)


def test_long_texts_in_one_language_are_accepted(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("text is not null")
    learned = language.learn(docs.where("doc_id % 2 = 0"))
    long = docs.where("doc_id % 2 = 1").groupBy("lang").agg(F.array_join(F.collect_list("text"), " ").alias("text"))
    long = long.selectExpr("posexplode(array(10000, 100000, 300000)) as (doc_id, size)", "lang", "text").selectExpr(
        "doc_id + 10 * crc32(lang) as doc_id", "lang", "substring(repeat(text, 20), 1, size) as text")
    rows = language.identify(long, learned).join(long.select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) == 3 * len(learned)
    assert all(r.accepted and r.lang_pred == r.lang and r.score > 0.9 for r in rows), rows


def test_quality_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = queries.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    good, bad = [r for r in rows if r.quality == 1], [r for r in rows if r.quality == 0]
    assert sum(r.predicted for r in good) > 0.95 * len(good)
    assert sum(r.predicted for r in bad) < 0.4 * len(bad)


def test_odd_rows(spark):
    texts = [None, "", "12 ½ %", "the cat", "the cat", "le chat " * 30_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, score string")
    learned = spark.createDataFrame([(1, "the cat is on the mat", "en"), (2, "le chat est sur le lit", "fr"), (3, None, "de"),
                                     (4, "a", None)], "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, language.learn(learned)).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["und", "und", "und", "en", "en", "fr"]
    assert all(0 <= r.score <= 1 for r in found.values()) and not found[0].accepted
    labels = spark.createDataFrame([(3, 1), (5, 0), (5, None)], "doc_id bigint, quality int")
    assert quality.learn(docs, labels.where("quality = 1")) is None
    assert docs.where(quality.scorer(None)("text") == 1).count() == 6
    model = quality.QualityModel(b"the cat " * 9, b"le chat " * 9, [0.0, 1.0] + [0.0] * 7)
    assert docs.where(quality.scorer(model)("text").between(0, 1)).count() == 6


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert language.learn(none) == {}
    assert language.identify(none, {}).collect() == []
    one = none.unionByName(spark.createDataFrame([(1, "a", "en")], none.schema))
    assert language.identify(one, {}).select("lang_pred").first()[0] == "und"
    assert quality.learn(one, spark.createDataFrame([], "doc_id bigint, quality int")) is None
    assert none.select(quality.scorer(quality.QualityModel(b"", b"", [0.0] * 9))("text")).collect() == []
