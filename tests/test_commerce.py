"""Commerce and report jobs against the reference SQL, plus small hand-built cases."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, counted, duck
from tidepool.apps import commerce, reports
from tidepool.plans import commerce as C
from tidepool.plans import commerce_sql as S

CASES = [
    (commerce.effective_price, S.EFFECTIVE_PRICE_SQL),
    (commerce.extract_promo_terms, S.EXTRACT_PROMO_TERMS_SQL),
    (commerce.bucketed_sales, S.BUCKETED_SALES_SQL),
    (commerce.bucketed_platform_sales, S.BUCKETED_PLATFORM_SALES_SQL),
    (commerce.attribute_sales, S.ATTRIBUTE_SALES_SQL),
    (commerce.snapshot_sales_delta, S.SNAPSHOT_SALES_DELTA_SQL),
    (commerce.latest_sales, S.LATEST_SALES_SQL),
    (commerce.sales_increment, S.SALES_INCREMENT_SQL),
    (commerce.audience_peak, S.AUDIENCE_PEAK_SQL),
    (commerce.sales_with_audience, S.SALES_WITH_AUDIENCE_SQL),
    (commerce.sales_with_price, S.SALES_WITH_PRICE_SQL),
    (commerce.sales_movers, S.SALES_MOVERS_SQL),
    (commerce.sales_trend, S.SALES_TREND_SQL),
    (reports.top_promotions_per_room, S.TOP_PROMOTIONS_PER_ROOM_SQL),
    (reports.top_selling_promotions, S.TOP_SELLING_PROMOTIONS_SQL),
    (reports.weekly_sales, S.WEEKLY_SALES_SQL),
    (reports.monthly_sales, S.MONTHLY_SALES_SQL),
    (reports.period_over_period_sales, S.PERIOD_OVER_PERIOD_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


GOODS_SCHEMA = ("promotion_id string, room_id string, live_id string, ts long, sales_number long, "
                "seckill_min_price double, min_price double, promote_remark string, coupon long")


def _with_platform(df):
    return df.withColumn("platform_sales_number", F.col("sales_number")).withColumn("platform_price", F.lit(0).cast("long"))


def test_effective_price_rules(spark):
    # Made-up listings: spend-and-save remark, full-width comma, malformed term, coupon below price.
    rows = [("a", "r", "l", 1, 0, 0.0, 20000.0, "满189元,省1.00元", 500),
            ("b", "r", "l", 1, 0, 5000.0, 9900.0, "满99元，省30元", 0),
            ("c", "r", "l", 1, 0, 0.0, 1000.0, "满1..2元,省3元", 2000)]
    out = {r.promotion_id: r for r in C.effective_price(spark.createDataFrame(rows, GOODS_SCHEMA)).collect()}
    assert (out["a"].threshold, out["a"].discount, out["a"].effective_price) == (18900.0, 100.0, 19400.0)
    assert (out["b"].base_price, out["b"].threshold, out["b"].effective_price) == (5000.0, 0.0, 5000.0)
    assert (out["c"].threshold, out["c"].discount, out["c"].effective_price) == (0.0, 300.0, 700.0)


def test_bucketed_sales_telescopes(spark):
    # One made-up listing polled across two buckets, with a duplicate reading and a counter step back.
    goods = _with_platform(spark.createDataFrame(
        [("p", "r", "l", 0, 10, 0.0, 100.0, None, 0), ("p", "r", "l", 100, 15, 0.0, 100.0, None, 0),
         ("p", "r", "l", 100, 14, 0.0, 100.0, None, 0), ("p", "r", "l", 310, 12, 0.0, 100.0, None, 0),
         ("p", "r", "l", 400, 30, 0.0, 100.0, None, 0)], GOODS_SCHEMA))
    anchors = spark.createDataFrame([("r", 50, 7, 9)], "room_id string, ts long, online_viewers int, total_viewers int")
    got = sorted((r.time_t, r.sn_add, r.max_online_viewers) for r in C.bucketed_sales(goods, anchors).collect())
    # bucket 0: (15-10) + (12-15) = 2; bucket 300: 30-12 = 18
    assert got == [(0, 2, 7), (300, 18, None)]


@pytest.mark.parametrize("job,more", [(C.bucketed_sales, ()), (C.bucketed_platform_sales, (20,))])
def test_bucketed_sales_read_each_snapshot_once(spark, job, more):
    # Made-up readings: a listing without a broadcast id, one without a promotion id, which gets no price, and a reading sent twice.
    made = [("p", "r", None, 0, 10, 0.0, 100.0, None, 0), ("p", "r", None, 310, 30, 0.0, 100.0, None, 0),
            ("p", "r", None, 310, 30, 0.0, 100.0, None, 0), (None, "r", "l", 0, 1, 0.0, 100.0, None, 0), (None, "r", "l", 400, 5, 0.0, 100.0, None, 0)]
    anchors = spark.createDataFrame([("r", 50, 7, 9)], "room_id string, ts long, online_viewers int, total_viewers int")
    goods, read = counted(_with_platform(spark.createDataFrame(made, GOODS_SCHEMA)))
    assert [tuple(r) for r in job(goods, anchors).collect()] == [("p", "r", None, 0, 20, 100.0, 7, 9, *more)]
    assert read.value == len(made)
    assert job(_with_platform(spark.createDataFrame([], GOODS_SCHEMA)), anchors).collect() == []


def test_product_profile_carries_attributes_along(spark):
    schema = ("platform_id string, promotion_id string, room_id string, live_id string, ts long, record_id long, env_pos int, "
              "item_pos int, goods_pos int, sales_number long, product_id string, title string, price double, min_price double, "
              "coupon long, promote_remark string, images string")
    # Made-up readings of one listing without a broadcast id and of one without a promotion id.
    rows = [("p1", "a", "r", None, 7200, 1, 0, 0, 0, 5, "x", "old", 9.0, 8.0, 1, None, "[]"),
            ("p1", "a", "r", None, 7500, 2, 0, 0, 0, 9, "x", "new", 9.0, 0.0, 1, "m", "[]"),
            ("p1", None, "r", "l", 7200, 3, 0, 0, 0, 1, "y", "other", 2.0, 2.0, 0, None, "[]")]
    out = C.product_profile(spark.createDataFrame(rows, schema), size_s=600, step_s=300)
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()
    got = {(r.promotion_id, int(r.window_end.timestamp())): r for r in out.collect()}
    assert set(got) == {("a", 7500), ("a", 7800), ("a", 8100), (None, 7500), (None, 7800)}
    middle = got["a", 7800]
    assert (middle.title, middle.min_price, middle.promote_remark, middle.sales_inc, middle.live_inc) == ("new", 8.0, "m", 4, 4)
    assert middle.trend == '[{"time":7500,"sn":5},{"time":7800,"sn":9}]'
    assert (middle.on_sale_time, got[None, 7500].title) == (7200, "other")
