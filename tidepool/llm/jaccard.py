"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with equal shingle sets are one node. Two sets of similarity t or
more differ in few elements, so in any common order of all shingles both hold
some shared ones among their first. The join uses this three times:

1. Each set posts its smallest hashes. A set of which too few are held by other
   sets has no partner and drops out; most of a corpus ends here.
2. The full sets of the rest are ordered rarest shingle first. Small sets
   enumerate pairs of elements of their prefix, large ones are found by scanning
   the inverted lists of single elements; the size boundary is where the pairs of
   a set become more than the list entries it would scan.
3. Each list first tests its members against the one that holds the fewest
   shingles of its own, then, exactly, every remaining pair of different groups.
   A group of near copies thus costs one test per member, not one per pair.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.memory import frugal
from tidepool.llm.storage import broadcast_if_few, stored
from tidepool.llm.words import SPACED, groups, hashed_words, mix, shingle_hashes
from tidepool.operators.graph import connected_components

POSTINGS_PER_BUCKET = 500_000
BATCH_BYTES = 8 << 20
# A shingle that more sets of one batch hold is ranked after all others.
COMMON = 32
# Keeps the pairs of a small set's prefix to a few hundred, however long the lists.
LARGEST_ENUMERATED = 100
ALL = np.uint32(0xFFFFFFFF)


def missing(n, percent: int):
    """How many of its ``n`` shingles a set can lack in a partner at ``percent`` or more."""
    return n - (percent * n + 99) // 100


def posted(n, percent: int):
    """How many of the smallest hashes must be shared; more missing ones are posted besides."""
    return 1 + missing(n, percent) // 2


def _sets(shingle_words: int, percent: int, whole: bool):
    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            for first, part in groups(batch.column(1)):
                words, bounds = hashed_words(part, SPACED)
                sizes, digests, hashes = [], [], []
                for lo, hi in zip(bounds[:-1], bounds[1:]):
                    own = np.unique(shingle_hashes(words[lo:hi], shingle_words))
                    sizes.append(len(own))
                    digests.append(int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "big", signed=True))
                    keep = len(own) if whole else missing(len(own), percent) + posted(len(own), percent)
                    hashes.append(own[:keep].tobytes())
                yield pa.RecordBatch.from_arrays([ids.slice(first, len(part)), pa.array(sizes, pa.int64()),
                                                  pa.array(digests, pa.int64()), pa.array(hashes, pa.binary())],
                                                 names=["doc_id", "n_shingles", "digest", "hashes"])
    return run


def shingle_sets(docs: DataFrame, shingle_words: int, percent: int, whole: bool) -> DataFrame:
    """Per row of ``doc_id, text``: set size, digest of the set, and its sorted hashes or the smallest of them."""
    return docs.mapInArrow(frugal(_sets(shingle_words, percent, whole)),
                           "doc_id bigint, n_shingles bigint, digest bigint, hashes binary")


def _post(n_buckets: int):
    """Deal each batch's postings to buckets by hash; common shingles are answered at once."""
    def run(batches):
        parts = ((batch.column(0).slice(first, len(part)).to_pylist(), part)
                 for batch in batches for first, part in groups(batch.column(1), BATCH_BYTES))
        for number, (digests, part) in enumerate(parts):
            sets = dict(zip(digests, part))
            digest = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(x) // 8 for x in sets.values()])
            hashes = np.frombuffer(b"".join(sets.values()), np.uint64)
            order = np.argsort(hashes, kind="stable")
            hashes, digest = hashes[order], digest[order]
            start = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else order
            count = np.diff(np.append(start, len(hashes)))
            common = np.repeat(count > COMMON, count)
            marks = hashes[start[count > COMMON]]
            bucket = np.concatenate([hashes[~common], marks]) % np.uint64(n_buckets)
            kind = np.concatenate([np.zeros((~common).sum(), bool), np.ones(len(marks), bool)])
            posting = np.stack([np.concatenate([hashes[~common], marks]).view(np.int64),
                                np.concatenate([digest[~common], np.zeros(len(marks), np.int64)])], axis=1)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
            rows = [(b, posting[own[~kind[own]]].tobytes(), posting[own[kind[own]], 0].tobytes(), b"")
                    for b in range(n_buckets) if len(own := order[edges[b]:edges[b + 1]])]
            answered = np.stack([hashes[common].view(np.int64), digest[common]], axis=1)
            rows.append((number % n_buckets, b"", b"", answered.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                names=["bucket", "postings", "marks", "answered"])
    return run


def _packed(digest: np.ndarray, hashes: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles in order of their set: the sets, their first entries and the end, and the ordered columns."""
    order = np.argsort(digest, kind="stable")
    digests, first = np.unique(digest[order], return_index=True)
    return digests, np.append(first, len(digest)), hashes[order], held[order]


def _answer(n_parts: int, counts_only: bool):
    """For one bucket of shingles, those that several sets hold, dealt to parts by set."""
    def run(table: pa.Table) -> pa.Table:
        join = lambda name: np.frombuffer(b"".join(table[name].to_pylist()), np.int64)
        postings, answered = join("postings").reshape(-1, 2), join("answered").reshape(-1, 2)
        postings = postings[np.lexsort((postings[:, 1], postings[:, 0]))]
        new = np.ones(len(postings), bool)
        new[1:] = (postings[1:] != postings[:-1]).any(axis=1)  # copies of a set in other batches count once
        postings = postings[new]
        start = np.flatnonzero(np.append(True, postings[1:, 0] != postings[:-1, 0])[:len(postings)])
        count = np.diff(np.append(start, len(postings)))
        held = np.repeat(np.where(np.isin(postings[start, 0], join("marks")), ALL, count.astype(np.uint32)), count)
        shared = np.concatenate([postings[held > 1], answered])
        held = np.concatenate([held[held > 1], np.full(len(answered), ALL)])
        part = shared[:, 1].view(np.uint64) % np.uint64(n_parts) if len(shared) else held
        rows = []
        for number in np.unique(part).tolist():
            own = part == number
            digests, ends, hashes, times = _packed(shared[own, 1], shared[own, 0], held[own])
            rows.append({"part": number, "digests": digests.tobytes(), "sizes": np.diff(ends).tobytes(),
                         "hashes": b"" if counts_only else hashes.tobytes(), "held": b"" if counts_only else times.tobytes()})
        return pa.Table.from_pylist(rows, pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("digests", "sizes", "hashes", "held"))]))
    return run


def _gathered(table: pa.Table) -> pa.Table:
    """One row for each set of a part."""
    join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    digests, sizes = join("digests", np.int64), join("sizes", np.int64)
    hashes, held = join("hashes", np.int64), join("held", np.uint32)
    if not len(hashes):
        digests, of = np.unique(digests, return_inverse=True)
        return pa.table({"digest": digests, "n": np.bincount(of, sizes).astype(np.int64), "entries": np.zeros(len(digests), np.int64),
                         "hashes": pa.array([b""] * len(digests)), "held": pa.array([b""] * len(digests))})
    digests, ends, hashes, held = _packed(np.repeat(digests, sizes), hashes, held)
    spans = list(zip(ends[:-1].tolist(), ends[1:].tolist()))
    return pa.table({"digest": digests, "n": np.diff(ends), "entries": np.add.reduceat(held.astype(np.int64), ends[:-1]),
                     "hashes": pa.array([hashes[a:b].tobytes() for a, b in spans]), "held": pa.array([held[a:b].tobytes() for a, b in spans])})


def shared_shingles(sets: DataFrame, counts_only: bool = False) -> DataFrame:
    """``digest, n, entries, hashes, held``: the ``n`` shingles of each set that others hold, and by how many.

    ``entries`` sums up ``held``: the entries in the inverted lists of these shingles.
    Postings travel packed, first to a bucket of shingles and then to a part of the sets.
    """
    total = sets.agg(F.sum(F.length("hashes")) / 8).first()[0] or 0
    n = 1 + int(total // POSTINGS_PER_BUCKET)
    posted_ = sets.select("digest", "hashes").mapInArrow(frugal(_post(n)), "bucket int, postings binary, marks binary, answered binary")
    answered = posted_.groupBy("bucket").applyInArrow(
        _answer(n, counts_only), "part int, digests binary, sizes binary, hashes binary, held binary")
    return answered.groupBy("part").applyInArrow(_gathered, "digest bigint, n bigint, entries bigint, hashes binary, held binary")


def _signatures(percent: int, boundary: int):
    """Prefix elements of large sets, pairs of prefix elements of small ones.

    ``alone`` counts the elements that precede a signature in the common order. A
    partner whose first common signature it is holds none of them.
    """
    def run(batches):
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                n, hashes, held = r["n_shingles"], np.frombuffer(r["hashes"], np.uint64), np.frombuffer(r["held"], np.uint32)
                hashes = hashes[np.lexsort((hashes, held))]
                alone = n - len(hashes)
                room = missing(n, percent) - alone
                if room < 0:
                    continue
                found = []
                if n <= boundary:
                    pairs = mix(hashes[:room + 2, None] * np.uint64(3) + hashes[:room + 2])
                    found += [(pairs[i, j], alone + j - 1) for i, j in combinations(range(len(pairs)), 2)]
                if n * 100 // percent > boundary:
                    found += [(h, alone + i) for i, h in enumerate(hashes[:room + 1])]
                rows += [(r["digest"], n, before, int(h.astype(np.int64))) for h, before in found]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
                (pa.int64(),) * 4)], names=["digest", "n", "alone", "signature"])
    return run


def _similar(percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = np.sort(np.concatenate([a, b]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough; only sets that stand in a pair travel."""
    pairs = stored(pairs, "possible-pairs")
    side = lambda k: sets.select(F.col("digest").alias(k), F.col("hashes").alias(f"set_{k}"))
    partners = side("y").join(broadcast_if_few(pairs.select("y").distinct()), "y", "left_semi")
    return stored(side("x").join(broadcast_if_few(pairs), "x").join(partners, "y").select("x", "y", "set_x", "set_y")
                  .mapInArrow(frugal(_similar(percent)), "x bigint, y bigint"), "similar-sets")


def _possible(a: str, b: str, percent: int):
    """Whether two sets can be similar if the elements before this signature are not in common."""
    most = F.least(F.col(f"{a}.n") - F.col(f"{a}.alone"), F.col(f"{b}.n") - F.col(f"{b}.alone"))
    return 100 * most >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n") - most)


def similarity_groups(docs: DataFrame, percent: int = 80, shingle_words: int = 5, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row: groups of documents joined by similar shingle sets.

    Two documents link when their sets of ``shingle_words``-word shingles share
    at least ``percent`` percent of their union. ``component_id`` is the smallest
    id reachable by links. Texts with fewer words are one shingle; null texts and
    texts without words have no set and link with nothing, nor do their ids with
    other rows of the same id.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sets = stored(shingle_sets(docs, shingle_words, percent, whole=False), "shingle-sets")
    nodes = sets.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"))
    # The least number of smallest hashes that a set shares with a partner, which may be smaller than itself.
    fewest = F.floor((percent * F.col("n_shingles") + 99) / 100).cast("bigint")
    needed = F.floor((percent * fewest + 99) / 100).cast("bigint")
    needed = 1 + F.floor((fewest - needed) / 2)
    held = shared_shingles(sets.where("n_shingles > 0"), counts_only=True).select("digest", "n")
    chosen = stored(nodes.join(held, "digest").where(F.col("n") >= needed).select("doc_id", "digest"), "join-candidates")
    # The digest takes the place of the id, which other texts may share.
    texts = docs.join(broadcast_if_few(chosen), "doc_id").select(F.col("digest").alias("doc_id"), "text").dropDuplicates(["doc_id", "text"])
    whole = stored(shingle_sets(texts, shingle_words, percent, whole=True).where("doc_id = digest").drop("doc_id"), "candidate-sets")
    links = _links(whole, percent)
    groups_ = connected_components(links, "x", "y").select(F.col("node").alias("digest"), "component")
    named = sets.select("doc_id", "n_shingles", "digest").join(groups_, "digest", "left").withColumn(
        "component", F.coalesce("component", "digest"))
    named = stored(named, "grouped-documents")
    least = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = named.where("n_shingles > 0").join(least, "component").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(named.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _links(whole: DataFrame, percent: int) -> DataFrame:
    """Pairs of set digests that join all similar sets of ``whole`` into their groups."""
    parts = stored(shared_shingles(whole), "shared-shingles")
    entries, shared = parts.agg(F.sum("entries"), F.sum("n")).first()
    # A prefix of m elements has m (m - 1) / 2 pairs and scans m lists; it has m - 2 elements that may be missing.
    longest = 2 * (entries or 0) / (shared or 1) - 1
    boundary = int(min(LARGEST_ENUMERATED, max(0, longest) * 100 / max(1, 100 - percent)))
    rows = parts.join(whole.select("digest", "n_shingles"), "digest")
    lists = rows.select("digest", "n_shingles", "hashes", "held").mapInArrow(
        frugal(_signatures(percent, boundary)), "digest bigint, n bigint, alone bigint, signature bigint")
    lists = stored(lists, "inverted-lists")
    pivots = lists.groupBy("signature").agg(F.min(F.struct("alone", "digest", "n")).alias("p"), F.count("*").alias("members")).where(
        "members > 1").select("signature", "p.*")
    tests = lists.alias("l").join(pivots.alias("p"), "signature").where(
        (F.col("l.digest") != F.col("p.digest")) & _possible("l", "p", percent))
    tests = tests.select(F.col("l.digest").alias("x"), F.col("p.digest").alias("y")).distinct()
    links = _verified(tests, whole, percent)
    found = connected_components(links, "x", "y")
    lists = lists.join(found.withColumnRenamed("node", "digest"), "digest", "left").withColumn(
        "component", F.coalesce("component", "digest"))
    lists = stored(lists, "grouped-lists")
    mixed = lists.groupBy("signature").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
    lists = lists.join(mixed.select("signature"), "signature", "left_semi")
    rest = lists.alias("l").join(lists.alias("r"), "signature").where(
        (F.col("l.digest") < F.col("r.digest")) & (F.col("l.component") != F.col("r.component")) & _possible("l", "r", percent))
    rest = rest.select(F.col("l.digest").alias("x"), F.col("r.digest").alias("y")).distinct()
    return links.unionByName(_verified(rest, whole, percent))
