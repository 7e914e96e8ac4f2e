"""Feed reports, fan profiles and refused requests against plain replays in Python.

All payloads, listings and broadcasts written here are made up for the tests.
"""

import datetime as dt
import json
import math
import random
from collections import defaultdict

from tidepool.apps import feeds, reports, traffic
from tidepool.plans import feed_reports, ingest
from tidepool.plans import traffic as web
from tidepool.sources.tables import read_table
from tests.conftest import counted

GOODS = "platform_id string, promotion_id string, room_id string, live_id string, ts long, sales_number long, min_price double"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def day(ts):
    return dt.datetime.fromtimestamp(ts, dt.timezone.utc).date()


def some(values):
    return [x for x in values if x is not None]


def test_newest_entry_gives_the_whole_profile(spark):
    def fans(time, *entries, platform="p1", sent=None):
        return {"sid": platform, "time": sent, "item": [{"type": "scene_fans", "uid": "r", "time": time, "fansList": list(entries)}]}
    payloads = [fans("200", None, {"uid": "a", "nickname": " N ", "level": 7, "dyCoinOut": "15"}, {"uid": "a", "gender": "1", "dyCoinOut": "x"}),
                fans("100", {"uid": "a", "nickname": "old", "display_id": "d"}, {"uid": "b", "display_id": None, "dyCoinOut": 4}),
                fans("100", {"uid": "b", "nickname": "later record"}), fans("", {"uid": "c"}), fans("", {"uid": "d"}, sent=86400),
                fans(900, {"uid": ""}, {"nickname": "no id"}, {"uid": None}), fans(900, {"uid": "a"}, platform="p2")]
    feed = spark.createDataFrame([(i, json.dumps(p)) for i, p in enumerate(payloads)], "record_id long, payload string")
    assert rows(ingest.fan_profiles(ingest.decode_envelopes(feed)[0])) == [
        ("p1", "a", "", "", "1", "", 0, 200, "19700101"), ("p1", "b", "later record", "", "", "", 0, 100, "19700101"),
        ("p1", "d", "", "", "", "", 0, 86400, "19700102")]


def refused(requests):
    """Replay: at each minute's end a visitor over a limit is blocked anew."""
    minutes, out = defaultdict(int), []
    for r in requests:
        minutes[r[1], r[3] // 60 * 60] += 1
    blocks = defaultdict(list)
    for (visitor, minute), hits in sorted(minutes.items(), key=lambda x: x[0][1]):
        if hits > 1:
            blocks[visitor].append((minute + 60, minute + 60 + (300 if hits > 2 else 120)))
    for r in requests:
        newest = max((b for b in blocks[r[1]] if b[0] <= r[3]), default=None)
        if newest and r[3] < newest[1]:
            out.append((*r, *newest))
    return sorted(out, key=repr)


def test_refused_requests(spark, sf001):
    rng = random.Random(3)
    made = [(i, rng.choice(["", "v", "w", None]), "/", 1_772_000_000 + int(rng.expovariate(1 / 4000))) for i in range(400)]
    df = spark.createDataFrame(made, "record_id long, visitor_id string, url string, ts long").selectExpr("*", "timestamp_seconds(ts) AS ts_at")
    assert rows(web.blocked_requests(df)) == refused(made)
    real = [tuple(r) for r in feeds.requests(spark, sf001).select("record_id", "visitor_id", "url", "ts").collect()]
    assert rows(traffic.blocked_requests(spark, sf001)) == refused(real)


def test_platforms_by_day(spark):
    rng = random.Random(8)
    goods = [(rng.choice(["p1", "p2"]), rng.choice(["a", "b", None]), rng.choice(["r", "s"]), rng.choice(["l", None]), rng.randrange(0, 4 * 86400, 1800),
              rng.randrange(500), rng.choice([100.0, 250.0, 9999900.0])) for _ in range(300)]
    anchors = [(rng.choice(["p1", "p3"]), rng.choice(["r", "t"]), "l", rng.randrange(6 * 86400), rng.choice([None, 5, 9]), None) for _ in range(30)]
    shots, expected = defaultdict(list), {}
    for *listing, ts, sales, price in goods:
        shots[tuple(listing), ts].append((sales, price))
    by_listing = defaultdict(list)
    for (listing, ts), x in sorted(shots.items(), key=lambda x: x[0][1]):
        by_listing[listing].append((ts, max(s for s, _ in x), min(p for _, p in x)))
    facts = defaultdict(lambda: (set(), set(), [], [], []))
    for listing, line in by_listing.items():
        for (ts, sales, price), (_, following, _) in zip(line, line[1:] + line[-1:]):
            broadcasts, listings, units, turnover, _ = facts[listing[0], day(ts)]
            broadcasts.add(listing[2:])
            listings.add(listing)
            units.append(following - sales)
            turnover.append((following - sales) * price if price < 9999900 else 0)
    for platform, room, live, ts, online, _ in anchors:
        facts[platform, day(ts)][0].add((room, live))
        facts[platform, day(ts)][4].append(online)
    expected = [(*k, len(b), len(l), sum(u), float(sum(t)), max(some(v), default=None), None) for k, (b, l, u, t, v) in facts.items()]
    got = feed_reports.platform_daily_report(spark.createDataFrame(goods, GOODS), spark.createDataFrame(
        anchors, "platform_id string, room_id string, live_id string, ts long, online_viewers int, total_viewers int"))
    assert rows(got) == sorted(expected, key=repr)


def test_flash_sales(spark):
    rng = random.Random(6)
    sales = [(0, 0), (300, 500), (300, 400), (500, 300), (900, 950), (0, 100)]
    goods = [("p1", rng.choice(["a", "b", "c"]), "r", rng.choice(["l", None]), rng.randrange(0, 1000, 20), rng.choice([0, rng.randrange(1, 90)]),
              rng.choice([0.0, 50.0, 60.0]), *rng.choice(sales), rng.choice([0.0, 30.0, 40.0])) for _ in range(150)]
    expected = []
    for listing, start, end in {(g[:4], g[7], g[8]) for g in goods if 0 < g[7] < g[8]}:
        own = [g for g in goods if g[:4] == listing]
        level = lambda x: max((g[5] for g in own if g[4] < x and g[5] > 0), default=None)
        less = lambda a, b: None if a is None or b is None else a - b
        price = lambda i: min((g[i] for g in own if g[7:9] == (start, end) and g[i] > 0), default=None)
        expected.append((*listing, start, end, less(level(end), level(start)), less(level(start), level(2 * start - end)), price(9), price(6)))
    df = spark.createDataFrame(goods, GOODS + ", seckill_start_time long, seckill_end_time long, seckill_min_price double")
    assert rows(feed_reports.flash_sale_lift(df)) == sorted(expected, key=repr)


def test_flash_sales_read_each_snapshot_once(spark):
    schema = GOODS + ", seckill_start_time long, seckill_end_time long, seckill_min_price double"
    shot = lambda promotion, ts, sales: ("p1", promotion, "r", None, ts, sales, 50.0, 100, 200, None)
    # A missing promotion id is a listing of its own, copies change nothing, and a missing counter is no level.
    made = [shot(None, 10, 3), shot(None, 150, 9), shot(None, 150, 9), shot("a", 150, None)]
    goods, read = counted(spark.createDataFrame(made, schema))
    assert rows(feed_reports.flash_sale_lift(goods)) == [("p1", "a", "r", None, 100, 200, None, None, None, 50.0),
                                                         ("p1", None, "r", None, 100, 200, 6, None, None, 50.0)]
    assert read.value == len(made)
    assert rows(feed_reports.flash_sale_lift(spark.createDataFrame([], schema))) == []


def test_flash_sale_fields_are_read_from_the_feed(spark, sf001):
    assert all(0 < r.sale_start < r.sale_end for r in reports.flash_sale_lift(spark, sf001).collect())


def test_broadcasts(spark):
    anchors = spark.createDataFrame([("r", "l", 5, 10, 90), ("r", "l", 3, 20, 80), ("q", None, 7, 1, 2)],
                                    "room_id string, live_id string, ts long, online_viewers int, total_viewers int")
    sales = spark.createDataFrame([("r", "l", "b", 3, 2.0), ("r", "l", "a", 2, 5.0), ("r", "l", "a", 1, 1.0), ("s", "m", "c", 0, 9.0)],
                                  "room_id string, live_id string, promotion_id string, sn_add long, min_price double")
    talk = [(1, "r", "l", "chat", None), (2, "r", "l", "chat", None), (3, "q", None, "gift", 2.5), (3, "q", None, "gift", None),
            (3, "q", None, "purchase_intent", None), (4, "t", "n", "other", None)]
    talk = spark.createDataFrame(talk, "record_id long, room_id string, live_id string, kind string, gift_value double")
    kept = spark.createDataFrame([(1,), (3,), (4,)], "record_id long")
    assert rows(feed_reports.broadcast_report(anchors, sales, talk, kept)) == sorted([
        ("r", "l", 3, 5, 20, 90, 2, 6, 17.0, "a", 0, 1, 0.0), ("q", None, 7, 7, 1, 2, 0, 0, 0.0, None, 1, 0, 2.5),
        ("s", "m", None, None, None, None, 1, 0, 0.0, "c", 0, 0, 0.0), ("t", "n", None, None, None, None, 0, 0, 0.0, None, 0, 0, 0.0)], key=repr)


def test_feed_health(spark, sf001):
    rejected = {r.record_id for r in feeds.decode_rejects(spark, sf001).collect()}
    kept = {r.record_id for r in feeds.dedupe_feed_records(spark, sf001).collect()}
    times = defaultdict(list)
    for r in feeds.decode_envelopes(spark, sf001).collect():
        times[r.record_id].append(r.env_time)
    feed = read_table(spark, sf001, "feed_messages", ["record_id", "topic", "arrived_at"]).selectExpr("topic", "unix_micros(arrived_at) AS us", "record_id")
    hours, last = defaultdict(list), {}
    for topic, us, record in sorted(tuple(r) for r in feed.collect()):
        known = some(times[record])
        hours[topic, us // 3_600_000_000 * 3600].append((record, us // 1_000_000 - max(known) if known else None,
                                                         (us - last[topic]) // 1_000_000 if topic in last else None))
        last[topic] = us
    expected = []
    for (topic, hour), x in hours.items():
        delays, gaps = sorted(some(d for _, d, _ in x)), some(g for _, _, g in x)
        share = lambda p: delays[math.ceil(p * len(delays)) - 1] if delays else None
        expected.append((topic, hour, len(x), sum(r in rejected for r, *_ in x), sum(r not in kept for r, *_ in x),
                         sum(times[r].count(None) for r, *_ in x), share(0.5), share(0.95), max(delays, default=None), max(gaps, default=None)))
    got = reports.feed_health(spark, sf001).selectExpr("topic", "unix_seconds(hour_start) AS h", "* EXCEPT (topic, hour_start)")
    assert rows(got) == sorted(expected, key=repr)
