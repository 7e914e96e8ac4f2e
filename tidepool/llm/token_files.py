"""Token ids as Parquet list columns that can be read selectively.

Files hold documents in ascending order of their id. The ids are dictionary
coded (two bytes each for usual vocabularies), document ids and lengths delta
coded. Row groups and pages are small enough, and indexed by document id, that a
reader of a few documents fetches only their pages, and a reader of lengths
touches no token page at all.
"""

from __future__ import annotations

import functools
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.memory import frugal
from tidepool.llm.pretokens import Cache, SpecialTokens, cuts, load, named
from tidepool.llm.words import groups

WRITER = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}


class ByteLevelEncoder:
    """Encodes texts as the tokenizer file's own library does, for byte-level vocabularies."""

    def __init__(self, path: str):
        self.tokenizer = load(path)
        self.special = SpecialTokens(self.tokenizer)
        self.cache = Cache(lambda words, _: [[t.id for t in self.tokenizer.model.tokenize(named(w))] for w in words])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return self.special.encode_around(texts, self._encode_plain)

    def _encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        data, begin, stop, bounds = cuts(texts, attach_space=True)
        ids, size = self.cache.look_up(data, begin, stop)
        at = np.concatenate([[0], np.cumsum(size)])[bounds]
        return [ids[a:b] for a, b in zip(at[:-1], at[1:])]


@functools.lru_cache(maxsize=1)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """The encoder of a file with the words it knows, kept by each Python worker from task to task."""
    return ByteLevelEncoder(path)


def write_tokens(docs: DataFrame, out: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode every whole text, end it with ``end_id`` and write ``doc_id, n_tokens, ids`` to the folder ``out``.

    Null and empty texts hold the end id alone. Files follow each other in
    ascending document id, rows without an id first.
    """
    def run(batches):
        own = byte_level_encoder(tokenizer_path)
        for batch in batches:
            for first, part in groups(batch.column(1)):
                arrays = own.encode([t.decode() for t in part])
                size = np.array([len(a) + 1 for a in arrays])
                ends = np.cumsum(size)
                flat = np.full(ends[-1], end_id, np.int32)
                inside = np.ones(len(flat), bool)
                inside[ends - 1] = False
                flat[inside] = np.concatenate(arrays)
                offsets = np.concatenate([[0], ends]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), pa.array(size, pa.int32()),
                     pa.ListArray.from_arrays(offsets, flat)], names=["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(frugal(run), "doc_id bigint, n_tokens int, ids array<int>").write.options(**WRITER).parquet(out)


def read_tokens(spark: SparkSession, path: str, first_id: int | None = None, last_id: int | None = None) -> DataFrame:
    """The written rows, or those of a range of document ids; unselected columns and pages are not read."""
    rows = spark.read.schema("doc_id bigint, n_tokens int, ids array<int>").parquet(path)
    if first_id is not None:
        rows = rows.where(F.col("doc_id") >= first_id)
    return rows if last_id is None else rows.where(F.col("doc_id") <= last_id)


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Per document, where its ids start in the row of all ids, their number and their CRC-32.

    Files are summed up first, so only one row per file is ever put in order as a whole.
    """
    def run(batches):
        for batch in batches:
            ids = batch.column(3)
            flat, offsets = ids.flatten().to_numpy(), np.asarray(ids.offsets) - ids.offsets[0].as_py()
            flat = flat.astype("<u4")
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:3], pa.array(np.diff(offsets), pa.int64()),
                pa.array([zlib.crc32(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())],
                names=["doc_id", "file", "row", "n_tokens", "ids_crc32"])

    rows = read_tokens(spark, path).select(
        "doc_id", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"), "ids")
    docs = rows.mapInArrow(frugal(run), "doc_id bigint, file string, row bigint, n_tokens bigint, ids_crc32 bigint")
    sizes = read_tokens(spark, path).groupBy(F.col("_metadata.file_name").alias("file")).agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("file")) - F.col("total")
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row")) - F.col("n_tokens")
    return docs.join(sizes.select("file", before.alias("before")), "file").select(
        "doc_id", (F.col("before") + within).alias("start"), "n_tokens", "ids_crc32")
