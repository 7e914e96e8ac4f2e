"""Live-commerce sales analytics over goods and anchor snapshots.

``G`` is a product listing: ``(promotion_id, room_id, live_id)``.
``sales_number`` is a cumulative counter that is polled repeatedly, so units
sold are differences between successive readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.dates import bucket_start, day_key, minute_key
from tidepool.functions.text import is_spend_save, promo_terms, term_cents
from tidepool.operators.keys import join_null_safe
from tidepool.operators.analytic import next_delta
from tidepool.operators.windows import pane_slide, pane_slide_long
from tidepool.session import checkpoint_root

G = ["promotion_id", "room_id", "live_id"]
SEQ = ["record_id", "env_pos", "item_pos", "goods_pos"]
BUCKET_S = 300
# Placeholder list prices (in whole yuan after dividing cents by 100) that
# platforms send for items that are not really on sale.
PLACEHOLDER_PRICES = [9999999, 999999, 99999]
# Audience share factor used when splitting a promotion's sales among rooms.
AUDIENCE_FACTOR = 1.38


# ------------------------------------------------------------------ prices

def price_rule(base_price: Column, remark: Column, max_coupon: Column) -> dict[str, Column]:
    """The buyer's price from aggregated listing fields.

    ``remark`` of the spend-and-save form gives a threshold and a discount
    (both x100, to cents; a non-number counts 0). The discount applies when
    the base price reaches the threshold; then the largest coupon applies when
    the price is above it.
    """
    terms = promo_terms(remark)
    spend_save = F.coalesce(is_spend_save(remark), F.lit(False))
    threshold = F.when(spend_save, F.coalesce(term_cents(terms, 0), F.lit(0.0))).otherwise(F.lit(0.0))
    discount = F.when(spend_save, F.coalesce(term_cents(terms, 1), F.lit(0.0))).otherwise(F.lit(0.0))
    after_discount = F.when(base_price >= threshold, base_price - discount).otherwise(base_price)
    price = F.when(after_discount > max_coupon, after_discount - max_coupon).otherwise(after_discount)
    return {"threshold": threshold, "discount": discount, "effective_price": price}


def _price_parts(prefix: str = "") -> list[Column]:
    return [F.max("seckill_min_price").alias(prefix + "seckill"), F.min("min_price").alias(prefix + "low"),
            F.max("promote_remark").alias(prefix + "remark"), F.max("coupon").alias(prefix + "coupon")]


def _merge_price_parts(prefix: str = "") -> list[Column]:
    """Roll price parts named ``<prefix>seckill`` etc. up to seckill, low, remark, coupon."""
    return [F.max(prefix + "seckill").alias("seckill"), F.min(prefix + "low").alias("low"),
            F.max(prefix + "remark").alias("remark"), F.max(prefix + "coupon").alias("coupon")]


def _priced(df: DataFrame, base: Column | None = None) -> DataFrame:
    base_price = base if base is not None else F.when(F.col("seckill") > 0, F.col("seckill")).otherwise(F.col("low"))
    out = df.withColumn("base_price", base_price)
    rule = price_rule(F.col("base_price"), F.col("remark"), F.col("coupon"))
    return out.select("*", *[c.alias(n) for n, c in rule.items()])


def effective_price(goods: DataFrame) -> DataFrame:
    """Per promotion over the whole input: base price, remark terms, coupon and the resulting price."""
    parts = goods.groupBy("promotion_id").agg(*_price_parts())
    out = _priced(parts)
    return out.select("promotion_id", "base_price", "remark", "threshold", "discount",
                      F.col("coupon").alias("max_coupon"), "effective_price")


def extract_promo_terms(goods: DataFrame) -> DataFrame:
    """Each distinct remark with its numeric terms, threshold and discount in cents, and its form."""
    remarks = goods.where(F.col("promote_remark").isNotNull()).select(F.col("promote_remark").alias("remark")).distinct()
    terms = promo_terms(F.col("remark"))
    return remarks.select("remark", terms.alias("terms"), term_cents(terms, 0).alias("threshold"),
                          term_cents(terms, 1).alias("discount"), is_spend_save(F.col("remark")).alias("spend_save"))


# ------------------------------------------------------------------ five-minute buckets

def audience_per_bucket(anchors: DataFrame) -> DataFrame:
    """Peak online and total viewers per room and five-minute bucket."""
    return anchors.groupBy("room_id", bucket_start(F.col("ts"), BUCKET_S).alias("time_t")).agg(
        F.max("online_viewers").alias("max_online_viewers"), F.max("total_viewers").alias("uv"))


def _bucket_sales(buckets: DataFrame) -> DataFrame:
    """Units per listing and bucket from per-bucket first and last readings.

    The delta of each snapshot (next reading minus this one) belongs to the
    earlier snapshot's bucket, so a bucket's deltas telescope: their sum is
    the first reading of the listing's next bucket (or this bucket's last
    reading, for the final bucket) minus this bucket's first reading. Only one
    row per listing and bucket needs ordering, whatever the snapshot rate.
    """
    w = Window.partitionBy(*G).orderBy("time_t")
    nxt = F.lead(F.col("first_sn")).over(w)
    return buckets.withColumn("sn_add", (F.coalesce(nxt, F.col("last_sn")) - F.col("first_sn")).cast("bigint"))


def _first_last(counter: str, keep: Column | None = None) -> list[Column]:
    """First reading (smallest ts, largest value on ties after de-duplication) and last reading."""
    first = F.struct((-F.col("ts")).alias("k"), F.col(counter).alias("v"))
    last = F.struct(F.col("ts").alias("k"), F.col(counter).alias("v"))
    if keep is not None:
        first, last = F.when(keep, first), F.when(keep, last)
    return [F.max(first)["v"].alias("first_sn"), F.max(last)["v"].alias("last_sn")]


def listing_buckets(goods: DataFrame) -> DataFrame:
    """Per listing and five-minute bucket, every partial aggregate the bucketed jobs need.

    First and last readings of both counters (the platform counter only over
    rows with a positive platform counter and a real list price), and the
    max/min price fields over all rows and over rows with a positive platform
    counter. All are mergeable, so they are combined map-side; both bucketed
    variants can read this one aggregate. Store it before it is read more than
    once (see :func:`_stored_buckets`); columns that are not selected cost nothing.
    """
    counted = F.col("platform_sales_number") > 0
    real_price = ~F.floor(F.col("min_price") / 100).isin(PLACEHOLDER_PRICES)
    rows = goods.select(*G, "ts", "sales_number", "platform_sales_number", "seckill_min_price", "min_price",
                        "promote_remark", "coupon", "platform_price", counted.alias("_c"),
                        (counted & real_price).alias("_ok"), bucket_start(F.col("ts"), BUCKET_S).alias("time_t"))

    def when_c(col: str) -> Column:
        return F.when(F.col("_c"), F.col(col))

    plat_first_last = [c.alias("plat_" + n) for c, n in
                       zip(_first_last("platform_sales_number", F.col("_ok")), ["first_sn", "last_sn"])]
    return rows.groupBy(*G, "time_t").agg(
        *_first_last("sales_number"), *_price_parts("p_"), *plat_first_last,
        F.max(when_c("seckill_min_price")).alias("c_seckill"), F.min(when_c("min_price")).alias("c_low"),
        F.max(when_c("promote_remark")).alias("c_remark"), F.max(when_c("coupon")).alias("c_coupon"),
        F.min(when_c("platform_price")).alias("c_plat"), F.max(when_c("sales_number")).alias("c_smax"),
        F.min(when_c("sales_number")).alias("c_smin"), F.max(F.col("_c").cast("int")).alias("_any_c"))


def _sales_rows(buckets: DataFrame, price: DataFrame, audience: DataFrame, first: str, last: str,
                extra: list[str]) -> DataFrame:
    sales = _bucket_sales(buckets.where(F.col(first).isNotNull())
                          .select(*G, "time_t", F.col(first).alias("first_sn"), F.col(last).alias("last_sn")))
    sales = sales.where(F.col("sn_add") != 0).join(price, "promotion_id")
    out = sales.join(audience, ["room_id", "time_t"], "left")
    return out.where(F.col("sn_add") > 0).select(
        *G, "time_t", "sn_add", "min_price", "max_online_viewers", "uv", *extra)


def bucketed_sales_from(buckets: DataFrame, audience: DataFrame) -> DataFrame:
    price = _priced(buckets.groupBy("promotion_id").agg(*_merge_price_parts("p_")))
    price = price.where(F.col("effective_price") > 0).select("promotion_id", F.col("effective_price").alias("min_price"))
    return _sales_rows(buckets, price, audience, "first_sn", "last_sn", [])


def bucketed_platform_sales_from(buckets: DataFrame, audience: DataFrame) -> DataFrame:
    per_promo = buckets.where(F.col("_any_c") == 1).groupBy("promotion_id").agg(
        *_merge_price_parts("c_"), F.min("c_plat").alias("plat"),
        (F.max("c_smax") - F.min("c_smin")).alias("max_sales"))
    base = (F.when(F.col("seckill") > 0, F.col("seckill"))
            .when(F.col("plat") > 0, F.col("plat").cast("double")).otherwise(F.col("low")))
    price = _priced(per_promo, base).where(F.col("effective_price") > 0) \
        .select("promotion_id", F.col("effective_price").alias("min_price"), "max_sales")
    return _sales_rows(buckets, price, audience, "plat_first_sn", "plat_last_sn", ["max_sales"])


def _stored_buckets(goods: DataFrame, *prefixes: str) -> DataFrame:
    """The listing buckets with the columns that one job uses, computed once.

    Sales and prices both read the buckets, but other columns of them. Spark would therefore
    not share the aggregate's exchange and would decode the feed again for the prices.
    """
    checkpoint_root(goods.sparkSession)
    buckets = listing_buckets(goods)
    return buckets.select(*G, "time_t", *[c for c in buckets.columns if c.startswith(prefixes)]).checkpoint()


def bucketed_sales(goods: DataFrame, anchors: DataFrame) -> DataFrame:
    """Units sold per listing and five-minute bucket at the effective price, with the room's audience.

    One pass over the goods rows aggregates, per listing and bucket, the first
    and last counter readings and the max/min price fields (all mergeable, so
    combined map-side). The promotion price rolls up from those partial rows;
    the audience is a partial aggregate per room and bucket.
    """
    return bucketed_sales_from(_stored_buckets(goods, "first_", "last_", "p_"), audience_per_bucket(anchors))


def bucketed_platform_sales(goods: DataFrame, anchors: DataFrame) -> DataFrame:
    """Bucketed sales on the platform-reported counter, without placeholder prices.

    Only rows with a positive platform counter count. Rows with a placeholder
    list price are left out of the sales, not out of the price. The base price
    prefers the flash-sale price, then the platform price, then the lowest
    price. ``max_sales`` is the promotion's overall counter range.
    """
    return bucketed_platform_sales_from(_stored_buckets(goods, "plat_", "c_", "_any_c"), audience_per_bucket(anchors))


def latest_price_fixes(price_fixes: DataFrame) -> DataFrame:
    """Per promotion, the newest manual price (ties: the lowest)."""
    return price_fixes.groupBy("promotion_id").agg(
        F.max(F.struct(F.col("updated_at"), (-F.col("min_price")).alias("neg")))["neg"].alias("neg")) \
        .select("promotion_id", (-F.col("neg")).alias("fixed_price"))


def viewer_cap(price: Column, v: Column) -> Column:
    """Largest plausible units for an audience of ``v``: tighter for pricier items and smaller rooms."""
    pricey = (F.when(v >= 100000, v / 4).when(v >= 10000, v / 6).when(v >= 5000, v / 12).otherwise(v / 60))
    return F.when(price > 100, pricey).otherwise(v.cast("double"))


def attribute_sales(bucketed: DataFrame, platform: DataFrame, fixes: DataFrame, price_fixes: DataFrame,
                    factor: float = AUDIENCE_FACTOR) -> DataFrame:
    """Merge sales sources, share each promotion-bucket's sales by room audience, fix prices, cap outliers.

    1. Rows: bucketed sales of listings absent from the platform table, the
       platform rows, and all manual fix rows.
    2. Per (promotion, bucket): ``m`` = least units, ``S`` = factor x total audience.
    3. Missing or zero audience takes the room's latest earlier non-zero value.
    4. A room with a small share of the audience gets ``trunc(m * v / S)``.
    5. Manual prices replace the price; 6-7. units are capped by the audience.
    """
    cols = [*G, "time_t", "sn_add", "min_price", "max_online_viewers"]
    base = bucketed.join(platform.select(*G).distinct(), G, "left_anti").select(*cols)
    rows = (base.unionByName(platform.select(*cols))
            .unionByName(fixes.select(*G, F.col("time_t").cast("bigint"), F.col("sn_add").cast("bigint"),
                                      F.col("min_price").cast("double"),
                                      F.col("max_online_viewers").cast("int"))))
    # The merged rows feed a window, a per-key table and a join; materialize them once.
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    grp = Window.partitionBy("promotion_id", "time_t")
    rows = rows.select("*", F.min("sn_add").over(grp).alias("_m"),
                       (F.lit(factor) * F.coalesce(F.sum("max_online_viewers").over(grp), F.lit(0))).alias("_S"))
    # Room audience fill: the latest non-zero value among rows strictly earlier in (time_t, live_id, promotion_id).
    order = ["time_t", "live_id", "promotion_id"]
    nz = F.when(F.col("max_online_viewers") != 0, F.col("max_online_viewers"))
    ties = rows.groupBy("room_id", *order).agg(F.max(nz).alias("_nz"))
    prior = Window.partitionBy("room_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ties = ties.select("room_id", *order, F.last("_nz", ignorenulls=True).over(prior).alias("_fill"))
    rows = join_null_safe(rows, ties, ["room_id", *order], "left")
    v = F.coalesce(nz, F.col("_fill"), F.lit(0))
    rows = rows.withColumn("_v", v)
    shared = F.when(F.col("_v") * F.lit(factor + 0.2) < F.col("_S"),
                    (F.col("_m") * F.col("_v") / F.col("_S")).cast("bigint")).otherwise(F.col("sn_add"))
    rows = rows.withColumn("_shared", shared)
    rows = rows.join(latest_price_fixes(price_fixes), "promotion_id", "left") \
        .withColumn("min_price", F.coalesce(F.col("fixed_price"), F.col("min_price")))
    cap = viewer_cap(F.col("min_price"), F.col("_v")).cast("bigint")
    return rows.select(*G, "time_t", F.least(F.col("_shared"), cap).alias("sn_add"), "min_price",
                       F.col("_v").cast("int").alias("max_online_viewers"), F.col("sn_add").alias("sn_add_origin"))


def snapshot_sales_delta(goods: DataFrame, chunk_days: int | None = 1) -> DataFrame:
    """Units sold from each snapshot until the listing's next one (0 for the last).

    Listings are split into day chunks so that a long-running hot listing is
    not ordered in a single task.
    """
    chunk = F.floor(F.col("ts") / 86400 / chunk_days) if chunk_days else None
    rows = goods.select(*SEQ, *G, "ts", "sales_number")
    out = next_delta(rows, G, ["ts", *SEQ], "sales_number", chunk=chunk)
    return out.select(*SEQ, *G, "ts", "sales_number", "next_delta")


# ------------------------------------------------------------------ sliding windows (10 min / 1 min)

WINDOW_S = 600
STEP_S = 60


def latest_key() -> Column:
    return F.struct(F.col("ts"), *[(-F.col(c)).alias(c) for c in SEQ], F.col("sales_number"))


def earliest_key() -> Column:
    return F.struct(F.col("ts"), *[F.col(c) for c in SEQ], F.col("sales_number"))


def _listing_windows(goods: DataFrame, size_s: int, step_s: int, with_price: bool = False) -> DataFrame:
    keys = ["platform_id", *G]
    pane_aggs = {"latest": F.max(latest_key()), "earliest": F.min(earliest_key()), "low": F.min("min_price")}
    merge = {"latest": F.max, "earliest": F.min, "low": F.min}
    if with_price:
        pane_aggs.update({"seckill": F.max("seckill_min_price"), "remark": F.max("promote_remark"),
                          "coupon": F.max("coupon")})
        merge.update({"seckill": F.max, "remark": F.max, "coupon": F.max})
    return pane_slide(goods, keys, "ts", size_s, step_s, pane_aggs, merge)


def latest_sales(goods: DataFrame, size_s: int = WINDOW_S, step_s: int = STEP_S) -> DataFrame:
    """Newest counter reading per platform, listing and sliding window (first arrival wins ties)."""
    w = _listing_windows(goods, size_s, step_s)
    return w.select("platform_id", *G, "window_start", "window_end", F.col("latest.ts").alias("latest_ts"),
                    F.col("latest.sales_number").alias("sales_number"))


def sales_increment(goods: DataFrame, size_s: int = WINDOW_S, step_s: int = STEP_S) -> DataFrame:
    """Units sold within each sliding window: newest minus earliest reading, with lowest price and time keys."""
    w = _listing_windows(goods, size_s, step_s)
    latest_ts = F.col("latest.ts")
    return w.select("platform_id", *G, "window_start", "window_end",
                    F.col("latest.sales_number").alias("sales_number"),
                    (F.col("latest.sales_number") - F.col("earliest.sales_number")).alias("sales_inc"),
                    F.col("low").alias("min_price"), F.col("earliest.ts").alias("start_time"),
                    day_key(latest_ts).alias("date"), minute_key(latest_ts).alias("minute_key"))


def audience_peak(anchors: DataFrame, size_s: int = WINDOW_S, step_s: int = STEP_S) -> DataFrame:
    """Peak online and total viewers per room, broadcast and sliding window."""
    w = pane_slide(anchors, ["platform_id", "room_id", "live_id"], "ts", size_s, step_s,
                   {"max_online_viewers": F.max("online_viewers"), "max_total_viewers": F.max("total_viewers"),
                    "latest_ts": F.max("ts")},
                   {"max_online_viewers": F.max, "max_total_viewers": F.max, "latest_ts": F.max})
    return w.select("platform_id", "room_id", "live_id", "window_start", "window_end", "max_online_viewers",
                    "max_total_viewers", "latest_ts", minute_key(F.col("latest_ts")).alias("minute_key"))


def sales_with_price(goods: DataFrame, size_s: int = WINDOW_S, step_s: int = STEP_S) -> DataFrame:
    """Each listing's newest sales per window, joined to its promotion's price over the same window."""
    w = _listing_windows(goods, size_s, step_s, with_price=True)
    left = w.select("platform_id", *G, "window_start", "window_end", F.col("latest.ts").alias("latest_ts"),
                    F.col("latest.sales_number").alias("sales_number"))
    parts = w.groupBy("platform_id", "promotion_id", "window_start").agg(
        F.max("seckill").alias("seckill"), F.min("low").alias("low"), F.max("remark").alias("remark"),
        F.max("coupon").alias("coupon"))
    right = _priced(parts).select("platform_id", "promotion_id", "window_start", "effective_price")
    joined = join_null_safe(left, right, ["platform_id", "promotion_id", "window_start"], "full")
    return joined.select("platform_id", "promotion_id", "room_id", "live_id", "window_start", "window_end",
                         "latest_ts", "sales_number", "effective_price")


def sales_with_audience(goods: DataFrame, anchors: DataFrame, size_s: int = WINDOW_S,
                        step_s: int = STEP_S) -> DataFrame:
    """Sales increments full-joined to audience peaks on room, broadcast, window and minute."""
    left = sales_increment(goods, size_s, step_s).select(
        "room_id", "live_id", "window_start", F.col("window_end").alias("_le"), "minute_key", "promotion_id",
        "sales_number", "sales_inc", "min_price")
    right = audience_peak(anchors, size_s, step_s).select(
        "room_id", "live_id", "window_start", F.col("window_end").alias("_re"), "minute_key",
        "max_online_viewers", "max_total_viewers")
    keys = ["room_id", "live_id", "window_start", "minute_key"]
    joined = join_null_safe(left, right, keys, "full")
    return joined.select(*keys[:3], F.coalesce("_le", "_re").alias("window_end"), "minute_key", "promotion_id",
                         "sales_number", "sales_inc", "min_price", "max_online_viewers", "max_total_viewers")


def sales_movers(goods: DataFrame, size_s: int = 48 * 3600, step_s: int = STEP_S) -> DataFrame:
    """Promotions whose counter moved within a long sliding window: low, high and first time.

    Uses change-point segments over one-minute panes with block prefix/suffix
    aggregates (see ``pane_slide_long``) instead of copying each row into
    2,880 windows.
    """
    out = pane_slide_long(goods, ["promotion_id"], "ts", size_s, step_s,
                          {"low_sales": F.min("sales_number"), "high_sales": F.max("sales_number"),
                           "first_ts": F.min("ts")},
                          {"low_sales": "min", "high_sales": "max", "first_ts": "min"})
    return out.where(F.col("low_sales") != F.col("high_sales")).select(
        "promotion_id", "window_start", "window_end", "low_sales", "high_sales", "first_ts")


def sales_trend(increments: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each window's increment with the listing's sales curve so far and units since its first window.

    The curve is JSON text ``[{"time":E,"sn":S},...]`` of every window of the
    listing ending at or before this one. Its length grows with the listing's
    history, as the curve is meant to. ``keep`` names further columns to return.
    """
    keys = ["platform_id", *G]
    w = Window.partitionBy(*keys).orderBy("window_end")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    point = F.struct(F.unix_seconds("window_end").alias("time"), F.col("sales_number").alias("sn"))
    return increments.select(
        *keys, "window_start", "window_end", "sales_number", "sales_inc", "min_price", "start_time", "minute_key",
        F.to_json(F.collect_list(point).over(run)).alias("trend"),
        (F.col("sales_number") - F.first("sales_number").over(run)).alias("live_inc"), *keep)


def product_profile(goods: DataFrame, size_s: int = 3600, step_s: int = 300) -> DataFrame:
    """Per listing and hour window (every five minutes): the newest snapshot's attributes, lowest
    positive price, sales so far, increments, trend and the listing's start, on-sale and end dates.
    """
    keys = ["platform_id", *G]
    attrs = F.struct(F.col("ts"), *[(-F.col(c)).alias(c) for c in SEQ], "sales_number", "product_id", "title",
                     "price", "min_price", "coupon", "promote_remark", "images")
    pos_price = F.when(F.col("min_price") > 0, F.col("min_price"))
    w = pane_slide(goods, keys, "ts", size_s, step_s,
                   {"latest": F.max(attrs), "earliest": F.min(earliest_key()), "low": F.min(pos_price)},
                   {"latest": F.max, "earliest": F.min, "low": F.min})
    inc = w.select(*keys, "window_start", "window_end",
                   F.col("latest.sales_number").alias("sales_number"),
                   (F.col("latest.sales_number") - F.col("earliest.sales_number")).alias("sales_inc"),
                   F.col("low").alias("min_price"), F.col("earliest.ts").alias("start_time"),
                   minute_key(F.col("latest.ts")).alias("minute_key"),
                   F.col("latest.ts").alias("latest_ts"), F.col("latest.product_id").alias("product_id"),
                   F.col("latest.title").alias("title"), F.col("latest.price").alias("price"),
                   F.col("latest.coupon").alias("coupon"), F.col("latest.promote_remark").alias("promote_remark"),
                   F.col("latest.images").alias("images"))
    listing = Window.partitionBy(*keys).orderBy("window_end").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    dated = inc.select(
        "*", day_key(F.first("latest_ts").over(listing)).alias("start_date"),
        F.first("latest_ts").over(listing).alias("on_sale_time"),
        day_key(F.max("latest_ts").over(whole)).alias("end_date"))
    # The attributes go along instead of being joined to the curves: Spark takes the long texts for
    # short ones and would broadcast them.
    attributes = ("product_id", "title", "price", "coupon", "promote_remark", "images")
    return sales_trend(dated, (*attributes, "start_date", "on_sale_time", "end_date")).select(
        *keys, "window_start", "window_end", "product_id", "title", "price", "min_price", "coupon",
        "promote_remark", "images", "sales_number", "sales_inc", "live_inc", "trend",
        "start_date", "on_sale_time", "end_date")
