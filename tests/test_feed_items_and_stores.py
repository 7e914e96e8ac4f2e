"""Feed items read from hand-written payloads, and writes to stores through a stand-in client.

All payloads, visitors and messages here are made up for the tests.
"""

import json
from tidepool.plans import ingest


def records(spark, *payloads):
    return spark.createDataFrame([(i, json.dumps(p)) for i, p in enumerate(payloads)], "record_id long, payload string")


def envelopes(spark, *payloads):
    return ingest.decode_envelopes(records(spark, *payloads))[0]


def fans(live, time, *ranked, platform="p1"):
    return {"sid": platform, "item": [{"type": "scene_fans", "uid": "r1", "liveId": live, "time": time, "fansList": list(ranked)}]}


def test_newest_fan_snapshot_wins(spark):
    rows = ingest.fan_rankings(envelopes(
        spark, fans("l1", "200", None, {"rank": 2, "uid": "f2", "nickname": "n", "fansClubLevel": 7, "dyCoinOut": "15"},
                    {"uid": "f3", "dyCoinOut": "x"}),
        fans("l1", "100", {"rank": 1, "uid": "older"}), fans("l2", 50, {"uid": "gone"}), fans("l2", 60),
        fans("l1", 900, {"uid": "elsewhere"}, platform="p2")))
    assert sorted(tuple(r) for r in rows.collect()) == [
        ("r1", "l1", 1, 200, 2, "f2", "n", "7", 15), ("r1", "l1", 2, 200, 0, "f3", None, None, 0)]


INTERACTIONS = {"sid": "p1", "item": [
    {"type": "scene_chat", "uid": "r", "time": 1, "subType": 1, "fromId": "u1"},
    {"type": "scene_chat", "uid": "r", "time": 2, "subType": 2, "fromId": "u2", "content": " hi "},
    {"type": "scene_chat", "uid": "r", "time": 3, "subType": 3, "giftCount": 3, "giftPrice": "2.5"},
    {"type": "scene_chat", "uid": "r", "time": 4, "subType": 3, "giftCount": 3, "giftPrice": "free"},
    {"type": "scene_chat", "uid": "r", "time": 5, "subType": 9},
    {"type": "scene_chat", "uid": "r", "subType": 1}]}


def test_interaction_kinds_and_values(spark):
    rows, rejects = ingest.interaction_events(envelopes(spark, INTERACTIONS))
    assert [(r.ts, r.kind, r.content, r.gift_count, r.gift_value) for r in rows.orderBy("ts").collect()] == [
        (1, "purchase_intent", None, 0, None), (2, "chat", " hi ", 0, None), (3, "gift", None, 3, 7.5),
        (4, "gift", None, 3, None), (5, "other", None, 0, None)]
    assert [r.item_pos for r in rejects.collect()] == [5]


def test_secondary_platforms_in_the_main_layout(spark):
    env = envelopes(
        spark,
        {"sid": "p2", "item": [
            {"type": "scene_goods_infos", "AuthorId": "a", "LiveId": "L", "TimeStamp": 1999, "goodsInfoList": [
                {"id": "g1", "soldNum": "5", "localPrice": "1.5", "displayPrice": "12d", "localTitle": "t"},
                {"id": "g2", "userId": "u", "timeStamp": 2500, "localPrice": "NaN"}]},
            {"type": "scene_basic", "AuthorId": "a", "LiveId": "L", "TimeStamp": 3000, "WatchCount": 9, "Title": "t"}]},
        {"sid": "p3", "item": [
            {"type": "scene_goods_infos", "timestamp": 77, "goodsInfoList": [
                {"promotion_id": "g3", "room_id": "r", "live_id": "l", "sales_number": 4, "min_price": 2, "price": 3, "title": "x"}]},
            {"type": "scene_basic", "room_id": "r", "live_id": "l", "timestamp": 8, "PV": 11, "title": "x"}]})
    goods = ingest.conform_platform_goods(env)[0].drop("record_id", "env_pos", "item_pos", "goods_pos")
    assert sorted(tuple(r) for r in goods.collect()) == [
        ("p2", "g1", "a", "L", 1, 5, 1.5, 0.0, "t"), ("p2", "g2", "u", "L", 2, 0, 0.0, 0.0, None),
        ("p3", "g3", "r", "l", 77, 4, 2.0, 3.0, "x")]
    anchors = ingest.conform_platform_anchors(env)[0].drop("record_id", "env_pos", "item_pos")
    assert sorted(tuple(r) for r in anchors.collect()) == [("p2", "a", "L", 3, 9, None, "t"), ("p3", "r", "l", 8, None, 11, "x")]


def stand_in(folder):
    """A factory of clients that log their calls to files of their own."""
    folder = str(folder)

    def make():
        import json
        import uuid

        class Client:
            def __init__(self):
                self.out = open(f"{folder}/{uuid.uuid4().hex}", "w")

            def log(self, *call):
                self.out.write(json.dumps(call) + "\n")

            def setex(self, key, ttl, value):
                self.log(key, ttl, value)

            def lpush(self, key, value):
                self.log(key, value)

            def bulk(self, documents):
                self.log(*[d[:2] for d in documents])

            def close(self):
                self.out.close()
        return Client()
    return make


def calls(folder):
    return [[json.loads(line) for line in file.read_text().splitlines()] for file in folder.iterdir()]
