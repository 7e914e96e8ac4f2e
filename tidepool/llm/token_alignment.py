"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cover a text without gaps, so their tokens are intervals of its
bytes. All intervals of a run of texts are sorted by start; a group ends where the
next start reaches the largest end so far, which is where tokens of both sides end
together. Within groups, overlapping tokens are found by expanding each token's
range of partners, whose number is at most that of all tokens.
"""

from __future__ import annotations

import functools
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidepool.llm.memory import frugal, small_batches
from tidepool.llm.pretokens import Cache, cuts, unnamed
from tidepool.llm.storage import stored
from tidepool.llm.token_files import ByteLevelEncoder, byte_level_encoder
from tidepool.llm.words import groups

TEXTS_AT_ONCE = 250_000
CACHED_IDS = 4_000_000

ALIGNED_SCHEMA = ("row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, n_links bigint, "
                  "links array<struct<a:int,b:int,n:int>>")


class PieceEncoder:
    """Encodes texts as the SentencePiece library does, each distinct fragment once.

    No piece holds a blank after another character, so a text may be cut before every
    run of blanks. Fragments that their pieces don't spell get the id ``unspelled``.
    """

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("pieces with inner blanks cannot be encoded by fragments")
        self.spelling = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(pieces)]
        self.length = np.array([*map(len, self.spelling), 0], np.int64)
        self.blank, self.unspelled = self.model.piece_to_id("▁"), len(pieces)
        self.cache = Cache(self._encode)

    def _encode(self, fragments: list[bytes], _) -> list[list[int]]:
        # The library puts a blank before every text itself, but not before an empty one.
        found = self.model.encode([f[1:].decode() for f in fragments], num_threads=1)
        found = [ids or [self.blank] for ids in found]
        return [ids if b"".join(map(self.spelling.__getitem__, ids)) == f else [self.unspelled]
                for ids, f in zip(found, fragments)]

    def look_up(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that each begin with a blank and end before ``ends``, and the bounds of each text's ids."""
        blank = data == 32
        blank[1:] &= data[:-1] != 32
        blank[np.append(0, ends[:-1] + 1)] = True
        begin = np.flatnonzero(blank)
        stop = np.append(begin[1:], ends[-1])
        bounds = np.searchsorted(begin, np.append(0, ends + 1))
        stop[bounds[1:] - 1] = ends
        if len(self.cache.ids) > CACHED_IDS:
            self.cache.clear()
        ids, size = self.cache.look_up(data, begin, stop)
        return ids, np.append(0, np.cumsum(size))[bounds]


@functools.lru_cache(maxsize=1)
def _encoders(a_path: str, b_path: str) -> tuple[ByteLevelEncoder, np.ndarray, PieceEncoder]:
    """Both encoders and the byte length of each A token, loaded once per Python worker."""
    a = byte_level_encoder(a_path)
    names = {i: token for token, i in a.tokenizer.get_vocab(with_added_tokens=False).items()}
    return a, np.array([len(unnamed(names[i])) if i in names else 0 for i in range(max(names) + 1)], np.int64), PieceEncoder(b_path)


def coalesce(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> np.ndarray:
    """The number of each interval's group; groups don't overlap and follow each other by start."""
    order = np.lexsort((side, starts))
    reached = np.maximum.accumulate(ends[order])
    new = np.ones(len(order), np.int64)
    new[1:] = starts[order][1:] >= reached[:-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new) - 1
    return out


def overlaps(a_start, a_end, b_start, b_end) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of all overlapping A and B intervals; those of one side don't overlap each other."""
    first = np.searchsorted(b_end, a_start, "right")
    n = np.searchsorted(b_start, a_end, "left") - first
    a = np.repeat(np.arange(len(n)), n)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(n) - n - first, n)


@functools.cache
def _written(size: int) -> np.ndarray:
    """Every id below ``size`` followed by ``,``, then by ``|``, then by ``;``."""
    return np.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], object)


def _kept(bounds: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens belong to the texts to keep, and the number of tokens of every kept text."""
    sizes = np.diff(bounds)
    return np.repeat(keep, sizes), sizes[keep]


def align_texts(texts: list[str], a: ByteLevelEncoder, a_length: np.ndarray, b: PieceEncoder):
    """For texts that are not empty: which ones both sides spell, then for these the numbers of A tokens,
    B tokens and groups, the groups as text, and text number, A id and B id of all links."""
    texts = [" " + t for t in texts]
    data, begin, stop, bounds = cuts(texts, attach_space=True)
    ends = np.cumsum([len(t.encode()) + 1 for t in texts]) - 1
    a_ids, size = a.cache.look_up(data, begin, stop)
    a_bounds = np.append(0, np.cumsum(size))[bounds]
    b_ids, b_bounds = b.look_up(data, ends)
    spelled = np.logical_and.reduceat(b_ids != b.unspelled, b_bounds[:-1])
    keep, n_a = _kept(a_bounds, spelled)
    a_ids = a_ids[keep].astype(np.int64)
    keep, n_b = _kept(b_bounds, spelled)
    b_ids = b_ids[keep].astype(np.int64)

    a_end, b_end = np.cumsum(a_length[a_ids]), np.cumsum(b.length[b_ids])
    a_start, b_start = a_end - a_length[a_ids], b_end - b.length[b_ids]
    side = np.repeat([0, 1], [len(a_ids), len(b_ids)])
    group = coalesce(np.concatenate([a_start, b_start]), np.concatenate([a_end, b_end]), side)

    place = 2 * group + side
    order = np.argsort(place, kind="stable")
    change = np.diff(place[order], append=place.max(initial=0) + 2)
    mark = np.where(change == 0, 0, np.where((change == 1) & (side[order] == 0), 1, 2))
    size = max(len(a_length), len(b.length))
    written = _written(size)[mark * size + np.concatenate([a_ids, b_ids])[order]]
    cut = np.append(0, np.cumsum(n_a + n_b))
    lines = ["".join(written[i:j])[:-1] for i, j in zip(cut[:-1], cut[1:])]
    n_groups = np.diff(np.append(-1, group[:len(a_ids)][np.cumsum(n_a) - 1])) if len(n_a) else n_a

    left, right = overlaps(a_start, a_end, b_start, b_end)
    together = a_end[left] == b_end[right]
    left, right = left[together], right[together]
    return spelled, n_a, n_b, n_groups, lines, np.repeat(np.arange(len(n_a)), n_a)[left], a_ids[left], b_ids[right]


def _link_lists(n_texts: int, text: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Number of links of every text and its distinct id pairs, each with its number of links."""
    code, n = np.unique((text << 40) | (a << 20) | b, return_counts=True)
    offsets = np.searchsorted(code >> 40, np.arange(n_texts + 1)).astype(np.int32)
    pairs = pa.StructArray.from_arrays([((code >> 20) & 0xFFFFF).astype(np.int32), (code & 0xFFFFF).astype(np.int32),
                                        n.astype(np.int32)], names=["a", "b", "n"])
    return np.bincount(text, minlength=n_texts), pa.ListArray.from_arrays(offsets, pairs)


def align(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text",
          digests: bool = False) -> DataFrame:
    """Tokens of a byte-level vocabulary (A) beside those of a SentencePiece model (B) for every whole text.

    A encodes a blank and the text, B the text, before which it puts a blank itself.
    Strings of special tokens are plain text. Returns a row per document with its
    numbers of tokens and groups, ``groups`` as ``a1,a2|b1;a3|b2,b3`` (with ``digests``
    its SHA-256), and ``links``: the id pairs of tokens that end together. ``row``
    numbers the input's rows. Null and empty texts, and texts that the pieces don't
    spell (those with the character U+2581), have no tokens, groups or links.
    """
    def run(batches):
        encoders = _encoders(a_path, b_path)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, part in groups(batch.column(1), TEXTS_AT_ONCE):
                full = np.flatnonzero([len(t) > 0 for t in part])
                numbers, lines = np.zeros((3, len(part)), np.int64), [""] * len(part)
                text = a = b = np.empty(0, np.int64)
                if len(full):
                    spelled, *found, written, text, a, b = align_texts([part[i].decode() for i in full], *encoders)
                    full = full[spelled]
                    numbers[:, full] = found
                    for i, line in zip(full, written):
                        lines[i] = sha256(line.encode()).hexdigest() if digests else line
                    text = full[text]
                n_links, links = _link_lists(len(part), text, a, b)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(part))), batch.column(0).slice(first, len(part)),
                     *map(pa.array, numbers), pa.array(lines, pa.string()), pa.array(n_links), links],
                    names=["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "links"])
                row += len(part)

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(frugal(run), ALIGNED_SCHEMA)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, pair_count, best``: links of every id pair in all texts, and whether none of its B id has more."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("pair_count"))
    most = counts.groupBy("b").agg(F.max("pair_count").alias("most"))
    return counts.join(most, "b").select("a", "b", "pair_count", (F.col("pair_count") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add ``n_best``, the document's links that are the most frequent of their B id, and ``count_sum``, the sum of
    their pairs' counts over all texts.

    ``aligned`` should be stored, since it is read three times. Of two tokens that end
    together one is the end of the other, so the vocabularies alone bound the number of
    id pairs, whatever the corpus holds, and their counts can be broadcast.
    """
    counts = F.broadcast(stored(pair_counts(aligned), "pair-counts"))
    sums = aligned.select("row", F.inline("links")).join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("pair_count")).alias("count_sum"))
    total = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return aligned.drop("links").join(sums, "row", "left").select(
        *[c for c in aligned.columns if c not in ("row", "links")], total("n_best"), total("count_sum"))


def aligned_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Digests of every document's token groups with its link counts."""
    with small_batches(docs.sparkSession):
        aligned = stored(align(docs, a_path, b_path, digests=True), "aligned-tokens")
    return with_link_counts(aligned).withColumnRenamed("groups", "groups_sha256")
