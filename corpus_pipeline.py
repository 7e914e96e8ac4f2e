"""Prepare a text corpus for training, one stored stage after the other.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that the
stage before it kept. Stages but the last return the columns of ``documents``.
They limit the session's batches of texts to Python workers, which stay limited, since
what a stage returns is computed only after it has returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import bpe, decontamination, jaccard, quality, secrets
from tidepool.llm.memory import limit_batches
from tidepool.llm.queries import tokenizer_file
from tidepool.llm.storage import stored
from tidepool.sources.tables import read_table

# Documents that are more likely bad than good go.
LEAST_QUALITY = 0.5


def _with_key(docs: DataFrame) -> DataFrame:
    """Documents are told apart by id and text together, since an id may stand at several texts."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents with a key that is not in ``keys``."""
    dropped = stored(keys.toDF("_dropped"), "dropped-documents")
    return docs.join(dropped, F.col("_key") == F.col("_dropped"), "left_anti").drop("_key")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that bad text compresses better than good text."""
    limit_batches(spark)
    score = quality.scorer(quality.learn(docs, read_table(spark, data_dir, "labels")))
    return docs.where(score("text") >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group that shares 80 percent of its five-word shingles."""
    limit_batches(spark)
    docs = _with_key(docs)
    groups = jaccard.similarity_groups(docs, percent=80, shingle_words=5, id_col="_key").where("n_shingles > 0")
    members = groups.select(F.col("doc_id").alias("_key"), "component_id").join(docs.select("_key", "doc_id"), "_key")
    members = stored(members.distinct(), "group-members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_key")).alias("first"))
    dropped = members.join(first, "component_id").where("_key != first._key").select("_key")
    repeated = docs.groupBy("_key").count().where("count > 1").limit(1).count()
    kept = _without(docs, dropped)
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold ten consecutive words of a benchmark item."""
    limit_batches(spark)
    docs = _with_key(docs)
    found = decontamination.contamination(docs, read_table(spark, data_dir, "benchmark"), n_words=10, id_col="_key", short_items=False)
    return _without(docs, found.where("contaminated").select("doc_id"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by its kind in brackets."""
    limit_batches(spark)
    found = secrets.scan(docs, out_col="_secrets")
    found = found.withColumn("text", secrets.redacted(F.col("text"), F.col("_secrets")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.size("_secrets") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(
            docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every document that is left."""
    limit_batches(spark)
    return bpe.encode(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each is written as Parquet and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
