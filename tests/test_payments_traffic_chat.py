"""Payment, web-traffic and chat jobs against reference SQL and brute-force checks."""

import pytest

from tests.conftest import assert_same, duck
from tidepool.apps import chat, payments, traffic
from tidepool.apps.feeds import chat_messages_rows, requests
from tidepool.plans import chat_sql, payments_sql, traffic_sql

CASES = [
    (payments.amount_every_three, payments_sql.AMOUNT_EVERY_THREE_SQL),
    (payments.count_window_fold, payments_sql.COUNT_WINDOW_FOLD_SQL),
    (payments.running_sum, payments_sql.RUNNING_SUM_SQL),
    (payments.small_then_large, payments_sql.SMALL_THEN_LARGE_SQL),
    (payments.spend_report, payments_sql.SPEND_REPORT_SQL),
    (traffic.visitor_activity, traffic_sql.VISITOR_ACTIVITY_SQL),
    (traffic.visitor_sliding_activity, traffic_sql.VISITOR_SLIDING_ACTIVITY_SQL),
    (traffic.rate_limit, traffic_sql.RATE_LIMIT_SQL),
    (traffic.visitor_url_trail, traffic_sql.VISITOR_URL_TRAIL_SQL),
    (traffic.request_minute_batches, traffic_sql.REQUEST_MINUTE_BATCHES_SQL),
    (traffic.request_documents, traffic_sql.REQUEST_DOCUMENTS_SQL),
    (chat.chat_gift_window_join, chat_sql.CHAT_GIFT_WINDOW_JOIN_SQL),
    (chat.chat_gift_interval_join, chat_sql.CHAT_GIFT_INTERVAL_JOIN_SQL),
    (chat.chat_gift_cogroup, chat_sql.CHAT_GIFT_COGROUP_SQL),
    (chat.gift_revenue, chat_sql.GIFT_REVENUE_SQL),
    (chat.chat_word_count, chat_sql.CHAT_WORD_COUNT_SQL),
    (chat.chat_count_changelog, chat_sql.CHAT_COUNT_CHANGELOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_amount_blocks_example(spark):
    from tidepool.plans import payments as P
    df = spark.createDataFrame([(7, "2026-03-02 00:00:01", 1.0), (7, "2026-03-02 00:00:02", 2.0),
                                (7, "2026-03-02 00:00:03", 3.0), (7, "2026-03-02 00:00:04", 4.0)],
                               "account_id long, tx_time string, amount double") \
        .selectExpr("account_id", "CAST(tx_time AS TIMESTAMP) AS tx_time", "amount")
    assert [r.text for r in P.count_window_fold(df).collect()] == ["qh100200300"]
    assert [(r.sum_amount, r.avg_amount) for r in P.amount_every(df).collect()] == [(6.0, 2.0)]


def test_changelog_materializes_to_counts(spark, sf001):
    msgs = chat_messages_rows(spark, sf001)
    table = {r.from_id: r.msg_count for r in chat.chat_count_table(spark, sf001).collect()}
    expect = {r.from_id: r["count"] for r in msgs.groupBy("from_id").count().collect()}
    assert table == expect


def test_room_components_match_union_find(spark, sf001):
    msgs = chat_messages_rows(spark, sf001)
    pairs = {(r.room_id, r.from_id) for r in msgs.collect() if r.from_id and r.room_id is not None}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_sender = {}
    for room, sender in pairs:
        find(room)
        if sender in by_sender:
            a, b = find(by_sender[sender]), find(room)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_sender[sender] = room
    groups = {}
    for room in {p[0] for p in pairs}:
        groups.setdefault(find(room), []).append(room)
    expect = {room: (min(g), len(g)) for g in groups.values() for room in g}
    got = {r.room_id: (r.component_id, r.component_size) for r in chat.room_fan_components(spark, sf001).collect()}
    assert got == expect


def test_approx_visitors_error_bound(spark, sf001):
    exact = {(r.url, r.w): r.n for r in requests(spark, sf001).selectExpr(
        "url", "window(ts_at, '1 hour').start AS w", "coalesce(visitor_id, '') AS v")
        .groupBy("url", "w").agg({"v": "approx_count_distinct"}).limit(0).collect()}
    rows = traffic.approx_url_visitors(spark, sf001).collect()
    from pyspark.sql import functions as F
    ex = {(r.url, r.window_start): r.n for r in requests(spark, sf001).groupBy(
        "url", F.window("ts_at", "1 hour").start.alias("window_start")).agg(
        F.countDistinct(F.coalesce("visitor_id", F.lit(""))).alias("n")).collect()}
    assert not exact
    for r in rows:
        n = ex[(r.url, r.window_start)]
        assert abs(r.visitors_est - n) <= (1 if n < 20 else 0.05 * n)
