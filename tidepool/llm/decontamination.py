"""Find benchmark passages in a corpus through a positional inverted index.

The corpus index is a table of segments. A segment covers the documents of
about a megabyte of text and holds, for every term, the sorted positions
where it stands. A phrase is looked up in each segment by starting from the
positions of its rarest term there and keeping those where every other term,
from rare to frequent, stands at its own offset. Terms are 64-bit word hashes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.memory import frugal, small_batches
from tidepool.llm.storage import stored
from tidepool.llm.words import ALNUM, groups, hashed_words, text_bytes

# Unused positions between documents: no match within this distance crosses one.
GAP = 4096
PHRASES_AT_ONCE = 100_000
HITS_AT_ONCE = 250_000
# A segment takes about as much memory as its text, so few of them go to a worker together.
SEGMENTS_AT_ONCE = 2

INDEX_SCHEMA = ("segment bigint, doc_ids array<bigint>, n_words array<bigint>, terms binary, "
                "counts binary, positions binary")
MATCH_SCHEMA = "segment bigint, doc_pos int, doc_id bigint, item_id bigint, start_word bigint, end_word bigint"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids = batch.column(0)
        for first, part in groups(batch.column(1)):
            hashes, bounds = hashed_words(part, ALNUM)
            n_words = np.diff(bounds)
            positions = np.arange(len(hashes)) + np.repeat(np.arange(len(part)) * GAP, n_words)
            order = np.argsort(hashes, kind="stable")
            terms, counts = np.unique(hashes[order], return_counts=True)
            yield pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()),
                pa.array([ids.slice(first, len(part)).to_pylist()], pa.list_(pa.int64())),
                pa.array([n_words], pa.list_(pa.int64())),
                pa.array([terms.tobytes()], pa.binary()),
                pa.array([counts.astype(np.uint32).tobytes()], pa.binary()),
                pa.array([positions[order].astype(np.uint32).tobytes()], pa.binary())],
                names=["segment", "doc_ids", "n_words", "terms", "counts", "positions"])
            number += 1


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Positional index of every whole text, stored in the shared folder.

    Null and empty texts have no words but stay listed; repeated ids are
    separate documents. A document longer than a segment has one of its own.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return stored(rows.mapInArrow(frugal(_segments), INDEX_SCHEMA), "positional-index")


def phrases(items: DataFrame, n_words: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every distinct run of ``n_words`` words of each item; an item of fewer words, but not none, is one phrase."""
    if n_words >= GAP:
        raise ValueError(f"phrases must be shorter than {GAP} words")

    def windows(batches):
        for batch in batches:
            texts = text_bytes(batch.column(1))
            hashes, bounds = hashed_words(texts, ALNUM)
            out_ids, out = [], []
            for item, lo, hi in zip(batch.column(0).to_pylist(), bounds[:-1], bounds[1:]):
                size = min(n_words, hi - lo)
                if size:
                    runs = np.lib.stride_tricks.sliding_window_view(hashes[lo:hi], size)
                    distinct = {run.tobytes() for run in runs}
                    out.extend(distinct)
                    out_ids.extend([item] * len(distinct))
            yield pa.RecordBatch.from_arrays([pa.array(out_ids, pa.int64()), pa.array(out, pa.binary())],
                                             names=["item_id", "terms"])

    rows = items.select(F.col(id_col).cast("bigint").alias("item_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(frugal(windows), "item_id bigint, terms binary")


def _lookup(terms, counts, positions, wanted: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``wanted`` (phrases x words) with the position of each occurrence's first word."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    at = np.minimum(np.searchsorted(terms, wanted), max(0, len(terms) - 1))
    rows = np.flatnonzero((terms[at] == wanted).all(axis=1)) if len(terms) else found[0][0]
    if len(rows):
        keys = (np.repeat(np.arange(len(terms)), counts) << 32) | positions.astype(np.int64)
        ends, hits = np.cumsum(counts), np.cumsum(counts[at[rows]].min(axis=1))
        while len(rows):
            # Phrases of frequent words only have many places to test, so few of them are taken at once.
            n = max(1, int(np.searchsorted(hits, HITS_AT_ONCE, "right")))
            hit, start = _places(keys, ends, counts, at[rows[:n]], slop)
            found.append((rows[hit], start))
            rows, hits = rows[n:], hits[n:] - hits[n - 1]
    return tuple(map(np.concatenate, zip(*found)))


def _places(keys, ends, counts, at: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of known terms occur, from each one's rarest term on."""
    rare_first = np.argsort(counts[at], axis=1, kind="stable")
    rarest = np.take_along_axis(at, rare_first[:, :1], 1)[:, 0]
    n = counts[rarest]
    hit = np.repeat(np.arange(len(at)), n)
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    start = (keys[np.repeat(ends[rarest] - n, n) + within] & 0xFFFFFFFF) - np.repeat(rare_first[:, 0], n)
    for k in range(1, at.shape[1]):
        keep = start >= 0
        hit, start = hit[keep], start[keep]
        offset = rare_first[hit, k]
        key = (at[hit, offset] << 32) | (start + offset)
        found = np.minimum(np.searchsorted(keys, key - slop), len(keys) - 1)
        keep = (keys[found] >= key - slop) & (keys[found] <= key + slop)
        hit, start = hit[keep], start[keep]
    return hit, start


def _search(items: np.ndarray, by_length: dict[int, tuple[np.ndarray, np.ndarray]], slop: int):
    """The search of one block of phrases, to be mapped over segments."""
    def run(batches):
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                terms, counts = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["counts"], np.uint32)
                positions, n_words = np.frombuffer(row["positions"], np.uint32), np.array(row["n_words"], np.int64)
                first_word = np.cumsum(n_words) - n_words + np.arange(len(n_words)) * GAP
                found = []
                for size, (item, wanted) in by_length.items():
                    hit, start = _lookup(terms, counts.astype(np.int64), positions, wanted, slop)
                    doc = np.searchsorted(first_word, start, "right") - 1
                    found.append(np.stack([doc, item[hit], start - first_word[doc], start - first_word[doc] + size]))
                doc, item, start, end = np.concatenate(found, axis=1)
                order = np.lexsort((end, start, item, doc))
                doc, item, start, end = doc[order], item[order], start[order], end[order]
                # Overlapping occurrences of one item in one document become one span.
                pair = np.zeros(len(doc), np.int64)
                pair[1:] = np.cumsum((doc[1:] != doc[:-1]) | (item[1:] != item[:-1])) << 33
                new = np.ones(len(doc), bool)
                new[1:] = (start + pair)[1:] > np.maximum.accumulate(end + pair)[:-1]
                cut = np.flatnonzero(new)
                if len(cut):
                    ids = [row["doc_ids"][d] for d in doc[cut]]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(cut), row["segment"])), pa.array(doc[cut].astype(np.int32)),
                        pa.array(ids, pa.int64()), pa.array(items[item[cut]].tolist(), pa.int64()),
                        pa.array(start[cut]), pa.array(np.maximum.reduceat(end, cut))],
                        names=["segment", "doc_pos", "doc_id", "item_id", "start_word", "end_word"])
    return run


def find(index: DataFrame, wanted: DataFrame, slop: int = 0) -> DataFrame:
    """Where phrases occur: document, item and word span, overlapping spans of an item merged.

    With ``slop`` 0 the match is exact; otherwise each word may stand up to
    ``slop`` words from its place relative to the phrase's rarest word.
    Phrases go to the executors in blocks of at most ``PHRASES_AT_ONCE``, so
    neither the driver nor a task ever holds more than one block.
    """
    if not 0 <= slop < GAP // 2:
        raise ValueError(f"slop must be between 0 and {GAP // 2}")
    found: list[DataFrame] = []
    block: list = []

    def searched(rows):
        names = sorted({r["item_id"] for r in rows}, key=lambda x: (x is None, x))
        number = {x: i for i, x in enumerate(names)}
        sizes: dict[int, list] = {}
        for r in rows:
            sizes.setdefault(len(r["terms"]) // 8, []).append(r)
        by_length = {k: (np.array([number[r["item_id"]] for r in v], np.int64),
                         np.frombuffer(b"".join(bytes(r["terms"]) for r in v), np.uint64).reshape(-1, k))
                     for k, v in sizes.items()}
        return index.mapInArrow(frugal(_search(np.array(names, object), by_length, slop)), MATCH_SCHEMA)

    for row in wanted.toLocalIterator():
        block.append(row)
        if len(block) == PHRASES_AT_ONCE:
            found.append(searched(block))
            block = []
    if block:
        found.append(searched(block))
    # An empty local table would start further Python workers on every executor, so only a search for nothing returns one.
    return functools.reduce(DataFrame.unionByName, found) if found else index.sparkSession.createDataFrame([], MATCH_SCHEMA)


def contamination(docs: DataFrame, items: DataFrame, n_words: int = 10, id_col: str = "doc_id",
                  item_col: str = "item_id", short_items: bool = True) -> DataFrame:
    """Per document, the words that lie inside any ``n_words``-word run of an item.

    Items of fewer words count as a whole, or not at all without ``short_items``.
    Returns ``doc_id, n_words, n_hit, n_items, item_ids (sorted as strings),
    contaminated``, one row per input row; documents without words have zeros.
    """
    index = build_index(docs, id_col)
    wanted = phrases(items, n_words, item_col)
    if not short_items:
        wanted = wanted.where(F.octet_length("terms") == 8 * n_words)
    found = find(index, wanted)
    with small_batches(docs.sparkSession, SEGMENTS_AT_ONCE):
        spans = stored(found, "benchmark-spans")
    key = ["segment", "doc_pos"]
    before = Window.partitionBy(*key).orderBy("start_word", "end_word").rowsBetween(Window.unboundedPreceding, -1)
    covered = spans.withColumn("reached", F.coalesce(F.max("end_word").over(before), F.lit(0)))
    hits = covered.groupBy(*key).agg(
        F.sum(F.greatest(F.lit(0), F.col("end_word") - F.greatest("start_word", "reached"))).alias("n_hit"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    every = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("doc_pos", "doc"))
    return every.join(hits, key, "left").select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"))
