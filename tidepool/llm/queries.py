"""Ready-to-run corpus jobs ``f(spark, data_dir) -> DataFrame`` with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (bpe, decontamination, jaccard, language, manifest, mixing, quality, secrets, sharding, token_alignment, token_files,
                          warc)
from tidepool.llm.compression import held_out
from tidepool.session import scratch_path
from tidepool.sources.tables import read_table

GOOD_SCORE = 0.7


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie inside a ten-word run of a benchmark item."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "benchmark"), n_words=10)
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their five-word shingles."""
    return jaccard.similarity_groups(read_table(spark, data_dir, "documents"), percent=80, shingle_words=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one."""
    docs = read_table(spark, data_dir, "documents")
    fold = held_out("doc_id", 3, 1)
    found = language.identify(docs, language.learn(docs.where(~fold)))
    return found.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from three quarters of the labelled ones."""
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id", 4, 2))
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", quality.scorer(quality.learn(docs, labels))("text").alias("score"))
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
                        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def token_file_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files and return where each document lies in them."""
    out = scratch_path(spark, "token-files")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), out, tokenizer_file("byte_bpe_50k.json"))
    return token_files.token_offsets(spark, out)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's word-level ids and of the text decoded from them."""
    return bpe.round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document: numbers of each base kind, a digest of their spans, and all spans."""
    found = secrets.scan(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    kinds = [r.kind for r in secrets.BASE_RULES]
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *map(number, kinds), F.sha2(secrets.written(base), 256).alias("base_sha256"),
                        secrets.written(F.col("secrets")).alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, equal ones once, and return what the archives hold."""
    folder = scratch_path(spark, "web-archives")
    files = warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(files, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that lie in 32 shards by a hash of their id, moved to 40 shards of near equal bytes."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    old = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(32)).cast("int"))
    folders = sharding.reshard(old, 40, scratch_path(spark, "document-shards"))
    text = F.coalesce("text", F.lit(""))
    return sharding.read_shards(spark, folders, docs.schema).select(
        "doc_id", (F.octet_length(text) + sharding.ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of two vocabularies end together in every document, and how common the linked pairs are."""
    return token_alignment.aligned_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                                             tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof of membership, checked against a copy of the table in which half of the texts lost their line breaks."""
    docs = read_table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    text = F.when(held_out("doc_id", 2, 0), F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proven = manifest.manifest(docs, fields, claimed=manifest.leaf_digest([*fields[:-1], text]))
    found = proven.withColumn("folded_root", manifest.folded(F.col("claimed"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("proof")), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mixing.mixed_words(read_table(spark, data_dir, "documents", ["doc_id", "source", "text"]))
