"""Feed decoding against the reference SQL, plus hand-built edge cases."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck
from tidepool.apps import feeds
from tidepool.plans import ingest, ingest_sql

CASES = [
    ("decode_envelopes", ingest_sql.DECODE_ENVELOPES_SQL),
    ("anchor_snapshots", ingest_sql.ANCHOR_SNAPSHOTS_SQL),
    ("goods_snapshots", ingest_sql.GOODS_SNAPSHOTS_SQL),
    ("chat_messages", ingest_sql.CHAT_MESSAGES_SQL),
    ("gift_events", ingest_sql.GIFT_EVENTS_SQL),
    ("route_chat_items", ingest_sql.ROUTE_CHAT_ITEMS_SQL),
    ("web_requests", ingest_sql.WEB_REQUESTS_SQL),
    ("dedupe_feed_records", ingest_sql.DEDUPE_FEED_RECORDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(feeds, name)(spark, sf001), duck(sf001), sql)


def test_decode_edge_cases(spark):
    # Payloads made up for the test: good, array with junk elements, scalar, truncated, trailing junk, null.
    rows = [(1, '{"sid":"p1","time":"100","item":[{"type":"x"},null]}'),
            (2, '[{"sid":"p2","time":7}, 5, null, {"sid":"p3","time":" 9 "}]'),
            (3, '5'), (4, '{"sid":"p1",'), (5, '{"sid":"p1"} trailing'), (6, None), (7, '[]')]
    feed = spark.createDataFrame(rows, "record_id long, payload string")
    env, rej = ingest.decode_envelopes(feed)
    got = sorted((r.record_id, r.env_pos, r.sid, r.env_time, r.n_items) for r in env.drop("env").collect())
    assert got == [(1, 0, "p1", 100, 1), (2, 0, "p2", 7, 0), (2, 3, "p3", 9, 0)]
    assert sorted(r.record_id for r in rej.collect()) == [3, 4, 5, 6]


def test_goods_defaults_and_rejects(spark):
    # A made-up goods message: text numbers, missing fields, and an entry whose time is unusable.
    payload = ('{"sid":"p1","time":"","item":[{"type":"scene_goods_infos","uid":"r","liveId":"l","time":"50",'
               '"goodsInfoList":[{"promotion_id":"a","sales_number":"12","min_price":"99.5"},null,{}]},'
               '{"type":"scene_goods_infos","uid":"r","time":"","goodsInfoList":[{"promotion_id":"b"}]}]}')
    feed = spark.createDataFrame([(1, payload)], "record_id long, payload string")
    env, _ = ingest.decode_envelopes(feed)
    goods, rejects = ingest.goods_snapshots(env)
    rows = sorted(goods.select("goods_pos", "promotion_id", "sales_number", "min_price", "coupon", "images",
                               "promote_remark", "ts").collect())
    assert [tuple(r) for r in rows] == [(0, "a", 12, 99.5, 0, "[]", None, 50), (2, None, 0, 0.0, 0, "[]", None, 50)]
    assert rejects.count() == 1


def test_web_request_time_rules(spark):
    # Made-up request records: seconds, digit text, milliseconds, fraction, missing time, array payload.
    rows = [(1, '{"url":"/a","xhlid":"v","time":1772412022,"input":{"k":1}}'),
            (2, '{"url":"/b","xhlid":"","time":"1772412023"}'),
            (3, '{"url":"/c","time":1772412022000}'), (4, '{"url":"/d","time":1772412022.5}'),
            (5, '{"url":"/e"}'), (6, '[{"url":"/f","time":1772412022}]')]
    df = spark.createDataFrame(rows, "record_id long, payload string")
    ok, rej = ingest.web_requests(df)
    got = {r.record_id: (r.url, r.visitor_id, r.input_json) for r in ok.collect()}
    assert got == {1: ("/a", "v", '{"k":1}'), 2: ("/b", "", None)}
    assert sorted(r.record_id for r in rej.collect()) == [3, 4, 5, 6]
