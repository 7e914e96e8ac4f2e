"""Archives give back every page, and resharding is even, complete and moves little."""

import base64
import hashlib
import io
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import sharding, warc
from tidepool.session import scratch_path

PAGES = [(1, "http://a/?q=1 2%20", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", ""), (4, "u", None), (5, "u", "x" * 300_000), (6, "u\r\nX: y", "a\r\n\r\nb"),
         (9, "u", "<p>é</p>"), (None, "u", "alone")]


@pytest.mark.parametrize("least", [0, 5])
def test_archives_round_trip(spark, least):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").repartition(3).selectExpr("*", "0 as sum")
    folder = scratch_path(spark, "archives")
    files = warc.write_archives(pages, folder, least_bytes=least)
    rows = {r.page_id: r for r in warc.read_archives(files, folder).collect()}
    assert len(rows) == len(PAGES)
    kept = {h: max(p or -1 for p, _, x in PAGES if (x or "") == h) for h in {x or "" for _, _, x in PAGES}}
    for page_id, url, html in PAGES:
        row, raw = rows[page_id], (html or "").encode()
        revisit = len(raw) >= least and page_id is not None and kept[html or ""] != page_id
        assert (row.url, row.payload_bytes, row.record_type) == (url, len(raw), "revisit" if revisit else "response")
        assert row.payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert row.refers_to == (kept[html or ""] if revisit else None)
        assert revisit or bytes(row.payload) == raw


def test_damage_is_noticed():
    good = warc.record(1, "u", b"payload", None, False, "2026-01-01T00:00:00Z")
    (data,) = warc.members(io.BytesIO(good))
    assert warc.parse(data)["payload"] == b"payload"
    with pytest.raises(ValueError):
        warc.parse(data.replace(b"payload", b"pAyload"))
    with pytest.raises(ValueError):
        list(warc.members(io.BytesIO(good + good[:40])))


def test_records_of_other_writers():
    """Made-up records: other names, header forms and digests, none at all, and records that are no HTTP messages."""
    def read(*lines, block=b""):
        return warc.parse("\r\n".join(["WARC/1.0", *lines, f"content-length:{len(block)}", "", ""]).encode() + block + b"\r\n\r\n")
    page = b"HTTP/1.1 200 OK\r\nServer: a\r\n\r\n<p>"
    row = read("WARC-Type: response", "WARC-Record-ID: <urn:uuid:1b4e28ba>", "WARC-Target-URI: <http://a/>", block=page)
    assert (row["page_id"], row["url"], row["payload"], row["payload_bytes"], row["payload_digest"]) == (None, "http://a/", b"<p>", 3, warc.digest(b"<p>"))
    for claim in ("sha1:" + hashlib.sha1(b"<p>").hexdigest(), "sha-256:" + hashlib.sha256(b"<p>").hexdigest(), "new:0"):
        assert read("WARC-Type:response", f"WARC-Payload-Digest: {claim}", block=page)["payload"] == b"<p>"
    with pytest.raises(ValueError):
        read("WARC-Type: response", "WARC-Payload-Digest: md5:00", block=page)
    assert read("WARC-Type: warcinfo", block=b"software: x\r\n")["payload"] == b"software: x\r\n"
    row = read("WARC-Type: revisit", "WARC-Refers-To:\r\n <urn:uuid:2>", "WARC-Payload-Digest: sha1:ABC")
    assert (row["refers_to"], row["payload_bytes"], row["payload_digest"], row["payload"]) == (None, None, "ABC", None)


def test_no_pages(spark):
    folder = scratch_path(spark, "archives")
    files = warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), folder)
    assert warc.read_archives(files, folder).collect() == []


def test_flow_is_cheapest():
    rng = random.Random(2)
    for _ in range(60):
        supply = [rng.randrange(4) for _ in range(3)]
        capacity = [rng.randrange(1, 5) for _ in range(2)]
        capacity.append(max(0, sum(supply) - sum(capacity)))
        cost = np.array([[float(rng.randrange(5)) for _ in range(3)] for _ in range(3)])
        flow = sharding.cheapest_flow(supply, capacity, cost)
        assert (flow.sum(axis=1) == supply).all() and (flow.sum(axis=0) <= capacity).all() and (flow >= 0).all()
        units = [i for i, n in enumerate(supply) for _ in range(n)]
        best = min(sum(cost[i, j] for i, j in zip(units, to)) for to in itertools.product(range(3), repeat=len(units))
                   if all(to.count(j) <= capacity[j] for j in range(3)))
        assert (flow * cost).sum() == best


def test_only_changed_shards_are_written(spark):
    rng = random.Random(4)
    docs = [(i, "é" * rng.randrange(300) if i % 9 else None) for i in range(2000)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    first = sharding.reshard(frame.withColumn("shard", F.lit(None).cast("int")), 5, scratch_path(spark, "shards"))
    before = sharding.read_shards(spark, first, frame.schema)
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    totals = [r[1] for r in before.groupBy("shard").agg(F.sum(size)).collect()]
    assert len(totals) == 5 and max(totals) - min(totals) <= 700
    same = sharding.reshard(before.drop("slot"), 5, scratch_path(spark, "shards"), files=first)
    assert same == first
    more = sharding.reshard(before.drop("slot"), 6, scratch_path(spark, "shards"), files=first)
    after = sharding.read_shards(spark, more, frame.schema)
    old = {r.doc_id: r.shard for r in before.collect()}
    rows = after.collect()
    assert {r.doc_id: r.text for r in rows} == dict(docs) and len(rows) == len(docs)
    moved = sum(len((r.text or "").encode()) + 16 for r in rows if old[r.doc_id] != r.shard)
    assert moved <= 1.05 * sum(totals) / 6
    for shard in range(6):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_even_where_old_shards_are_a_hash_of_the_id(spark):
    docs = spark.range(1_000_000).selectExpr("id as doc_id", "'x' as text", "cast(pmod(xxhash64(id), 32) as int) as shard")
    folder = scratch_path(spark, "shards")
    assert set(sharding.reshard(docs, 40, folder).values()) == {folder}
    totals = [r["count"] for r in spark.read.parquet(folder).groupBy("shard").count().collect()]
    assert sum(totals) == 1_000_000 and len(totals) == 40
    assert max(totals) - min(totals) <= 0.002 * sum(totals) / 40, (max(totals) - min(totals)) / (sum(totals) / 40)


def test_no_rows_to_shard(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, shard int")
    folders = sharding.reshard(none, 3, scratch_path(spark, "shards"))
    assert set(folders) == {0, 1, 2} and sharding.read_shards(spark, folders, none.schema).collect() == []
