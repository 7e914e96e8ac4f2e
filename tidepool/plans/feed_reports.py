"""Reports over whole feeds: platforms by day, broadcasts, flash sales and the feed's own health."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.dates import utc_date
from tidepool.operators import analytic as A
from tidepool.plans.commerce import PLACEHOLDER_PRICES
from tidepool.session import checkpoint_root

LISTING = ["platform_id", "promotion_id", "room_id", "live_id"]


def _stacked(*parts: DataFrame) -> DataFrame:
    """The parts' rows under all their columns, null where a part lacks one."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _or_zero(name: str, kind: str = "bigint") -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)


def platform_daily_report(goods: DataFrame, anchors: DataFrame) -> DataFrame:
    """Broadcasts, listings, units, turnover and peak audience per platform and UTC day.

    ``goods`` and ``anchors`` hold the snapshots of all platforms in one layout. A snapshot's units are those
    sold until the listing's next one. Both feeds are reduced to one row per broadcast and day before they
    meet, so the distinct counts are plain sums and no day of a busy platform is gathered.
    """
    shots = goods.groupBy(*LISTING, "ts").agg(F.max("sales_number").alias("sales"), F.min("min_price").alias("min_price"))
    sold = A.next_delta(shots, LISTING, ["ts"], "sales", "units", chunk=A.time_chunk(shots, F.col("ts")))
    priced = ~F.floor(F.col("min_price") / 100).isin(PLACEHOLDER_PRICES)
    day, broadcast = utc_date(F.col("ts")).alias("d"), ["platform_id", "d", "room_id", "live_id"]
    listings = sold.groupBy(*LISTING, day).agg(F.sum("units").alias("units"),
                                               F.sum(F.when(priced, F.col("units") * F.col("min_price"))).alias("turnover"))
    sales = listings.groupBy(*broadcast).agg(F.count("*").alias("listings"), F.sum("units").alias("units"), F.sum("turnover").alias("turnover"))
    audience = anchors.groupBy("platform_id", day, "room_id", "live_id").agg(
        F.max("online_viewers").alias("max_online_viewers"), F.max("total_viewers").alias("max_total_viewers"))
    numbers, peaks = ["listings", "units", "turnover"], ["max_online_viewers", "max_total_viewers"]
    each = _stacked(sales, audience).groupBy(*broadcast).agg(*[F.sum(c).alias(c) for c in numbers], *[F.max(c).alias(c) for c in peaks])
    return each.groupBy("platform_id", "d").agg(F.count("*").alias("broadcasts"), _or_zero("listings"), _or_zero("units"),
                                                _or_zero("turnover", "double"), *[F.max(c).alias(c) for c in peaks])


def flash_sale_lift(goods: DataFrame) -> DataFrame:
    """Units sold while each flash sale ran and in the equally long time before it, with both prices.

    ``goods`` also holds ``seckill_start_time`` and ``seckill_end_time``. The level of sales at a sale's start, at
    its end and one length before its start is the greatest counter seen until then, read from one running maximum
    over snapshots and these points of time together. A level that no snapshot shows yet is null.
    """
    # Sales, levels and the time chunks all read the snapshots: decode the feed once and keep these few columns.
    checkpoint_root(goods.sparkSession)
    goods = goods.select(*LISTING, "ts", "sales_number", "seckill_start_time", "seckill_end_time", "seckill_min_price", "min_price").checkpoint()
    start, end = F.col("seckill_start_time").alias("sale_start"), F.col("seckill_end_time").alias("sale_end")
    price = lambda name: F.min(F.when(F.col(name) > 0, F.col(name)))
    sales = goods.where("0 < seckill_start_time AND seckill_start_time < seckill_end_time").groupBy(*LISTING, start, end).agg(
        price("seckill_min_price").alias("flash_price"), price("min_price").alias("regular_price"))
    levels = goods.where("sales_number > 0").groupBy(*LISTING, F.col("ts").alias("at")).agg(F.max("sales_number").alias("level"))
    points = {"before": F.col("sale_start") - (F.col("sale_end") - F.col("sale_start")), "start": F.col("sale_start"), "end": F.col("sale_end")}
    asked = sales.select("*", F.explode(F.array(*[F.struct(F.lit(n).alias("point"), c.alias("at")) for n, c in points.items()])).alias("p"))
    both = _stacked(levels, asked.select(*LISTING, "sale_start", "sale_end", "flash_price", "regular_price", "p.*"))
    # A snapshot at the very time counts for later points only.
    seen = A.running(both, LISTING, ["at", F.isnull("point")], {"sold": ("max", "level")}, chunk=A.time_chunk(both, F.col("at")))
    at = lambda point: F.max(F.when(F.col("point") == point, F.col("sold")))
    return seen.where("point IS NOT NULL").groupBy(*LISTING, "sale_start", "sale_end").agg(
        (at("end") - at("start")).alias("flash_units"), (at("start") - at("before")).alias("prior_units"),
        F.first("flash_price").alias("flash_price"), F.first("regular_price").alias("regular_price"))


def broadcast_report(anchors: DataFrame, sales: DataFrame, interactions: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per broadcast: time span, audience, attributed units and turnover, best seller, chats, intents and gifts.

    ``kept`` lists the records that are no redelivered copies; interactions count from these alone. Each
    input is reduced to a row per broadcast before they meet.
    """
    broadcast = ["room_id", "live_id"]
    audience = anchors.groupBy(*broadcast).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                               F.max("online_viewers").alias("peak_online"), F.max("total_viewers").alias("peak_total"))
    products = sales.groupBy(*broadcast, "promotion_id").agg(F.sum("sn_add").alias("units"), F.sum(F.col("sn_add") * F.col("min_price")).alias("turnover"))
    most = F.max("units").over(Window.partitionBy(*broadcast))
    best = F.min(F.when(F.col("units") == F.col("most"), F.col("promotion_id")))
    sold = products.withColumn("most", most).groupBy(*broadcast).agg(
        F.count("promotion_id").alias("products"), F.sum("units").alias("units"), F.sum("turnover").alias("turnover"), best.alias("top_promotion_id"))
    kinds = {"purchase_intents": "purchase_intent", "chats": "chat"}
    talk = interactions.join(kept.select("record_id"), "record_id", "left_semi").groupBy(*broadcast).agg(
        *[F.count_if(F.col("kind") == kind).alias(name) for name, kind in kinds.items()], F.sum("gift_value").alias("gift_value"))
    only = lambda *names: [F.max(c).alias(c) for c in names]
    return _stacked(audience, sold, talk).groupBy(*broadcast).agg(
        *only("first_ts", "last_ts", "peak_online", "peak_total"), _or_zero("products"), _or_zero("units"), _or_zero("turnover", "double"),
        *only("top_promotion_id"), *map(_or_zero, kinds), _or_zero("gift_value", "double"))


def feed_health(feed: DataFrame, envelopes: DataFrame, rejects: DataFrame, kept: DataFrame) -> DataFrame:
    """Volume, rejected, repeated and untimed messages, delays and the longest silence per topic and hour of arrival.

    A message's delay is its arrival minus its newest envelope time. What is known of a message is brought
    together by its record id in one shuffle; delays are whole seconds, so their exact percentiles come from counts.
    """
    arrived = feed.select("topic", "record_id", F.unix_micros("arrived_at").alias("us"))
    order = ["us", "record_id"]
    gaps = A.shift(arrived, ["topic"], order, ["us"], chunk=A.time_chunk(arrived, F.col("us")))
    times = envelopes.groupBy("record_id").agg(F.max("env_time").alias("env_time"), F.count_if(F.isnull("env_time")).alias("untimed"))
    facts = _stacked(gaps, times, rejects.select("record_id", F.lit(1).alias("rejected")), kept.select("record_id", F.lit(1).alias("kept")))
    names = ["topic", "us", "prev_us", "env_time", "untimed", "rejected", "kept"]
    each = facts.groupBy("record_id").agg(*[F.max(c).alias(c) for c in names])
    delay = F.floor(F.col("us") / 1_000_000) - F.col("env_time")
    each = each.select("*", delay.alias("delay"), F.floor((F.col("us") - F.col("prev_us")) / 1_000_000).alias("gap"))
    share = lambda p: F.expr(f"CAST(percentile_disc({p}) WITHIN GROUP (ORDER BY delay) AS BIGINT)")
    hour = F.timestamp_seconds(F.floor(F.col("us") / 3_600_000_000) * 3600)
    return each.groupBy("topic", hour.alias("hour_start")).agg(
        F.count("*").alias("records"), _or_zero("rejected"), F.count_if(F.isnull("kept")).alias("repeats"), _or_zero("untimed"),
        share(0.5).alias("median_delay_s"), share(0.95).alias("p95_delay_s"), F.max("delay").alias("max_delay_s"), F.max("gap").alias("longest_gap_s"))
