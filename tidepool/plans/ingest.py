"""Feed ingestion: JSON envelopes to typed snapshot tables.

Every payload is parsed once into a VARIANT. A payload is one envelope or an
array of them; envelopes hold an ``item`` array; goods items hold a
``goodsInfoList``. Positions (``env_pos``, ``item_pos``, ``goods_pos``) are
kept so that ``(record_id, env_pos, item_pos, goods_pos)`` is a stable,
unique arrival order (``seq``) for tie-breaking.

Each function returns ``(rows, rejects)`` where it can drop input, so bad
messages are quarantined with a reason instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import leaves as J
from tidepool.functions.dates import day_key

MAIN_PLATFORM = "p1"
ANCHOR_TYPE = "scene_basic"
GOODS_TYPE = "scene_goods_infos"
FANS_TYPE = "scene_fans"
INTERACTION_TYPE = "scene_chat"

REJECT_COLUMNS = ["record_id", "env_pos", "item_pos", "goods_pos", "reason"]


def _reject_frame(df: DataFrame, reason: Column) -> DataFrame:
    cols = {c: (F.col(c) if c in df.columns else F.lit(None).cast("int")) for c in REJECT_COLUMNS[:-1]}
    return df.select(*[v.alias(k) for k, v in cols.items()], reason.alias("reason"))


def decode_payloads(raw: DataFrame, payload_col: str = "payload") -> tuple[DataFrame, DataFrame]:
    """Split records into envelopes and rejects.

    A valid payload is JSON holding an object or an array. One row per object
    of a valid payload (array elements that are not objects are skipped but
    keep their positions). Rejects carry ``record_id`` and a reason.

    The payload is parsed once per record: the parsed value is bound inside a
    higher-order function and the per-record result is expanded with an outer
    ``inline``, so no filter is pushed below the parse (which would parse again).
    """
    payload = F.col(payload_col)

    def per_record(v: Column) -> Column:
        objs = J.objects_of(v)
        good = F.transform(objs, lambda e, i: F.struct(
            i.cast("int").alias("env_pos"), e.alias("env"), F.lit(None).cast("string").alias("reason")))
        reason = (F.when(payload.isNull(), "null payload").when(F.trim(payload) == "", "empty payload")
                  .when(v.isNull() | ~J.bracketed(payload), "malformed json").otherwise("not an object or array"))
        bad = F.array(F.struct(F.lit(None).cast("int").alias("env_pos"), F.lit(None).cast("variant").alias("env"),
                               reason.alias("reason")))
        return F.when(J.bracketed(payload) & objs.isNotNull(), good).otherwise(bad)

    keep = [c for c in raw.columns if c != payload_col]
    decoded = raw.select(*keep, F.inline_outer(J.bind(J.parse(payload), per_record)))
    envelopes = decoded.where(F.col("env").isNotNull() & J.is_object(F.col("env"))).drop("reason")
    rejects = _reject_frame(decoded.where(F.col("reason").isNotNull()), F.col("reason"))
    return envelopes, rejects


def mentions_any(payload: Column, words: list[str]) -> Column:
    """A cheap text test that a payload may contain one of ``words`` as a JSON string.

    Payloads with JSON escapes (``\\u``) always pass, since an escaped word
    would not be found literally; no payload that can hold the words is dropped.
    """
    cond = payload.contains("\\u")
    for w in words:
        cond = cond | payload.contains(w)
    return cond


def decode_envelopes(feed: DataFrame, item_types: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Commerce feed records to envelope rows with platform, room, time and item count.

    With ``item_types`` only payloads that can hold such items are parsed (a
    substring test runs before the JSON parse); use it when only those items
    are needed, since the envelopes and rejects then cover those payloads only.
    """
    raw = feed.select("record_id", "payload")
    if item_types:
        raw = raw.where(mentions_any(F.col("payload"), item_types))
    envelopes, rejects = decode_payloads(raw)
    items = J.array_of(F.col("env"), "$.item")
    out = envelopes.select(
        "record_id", F.col("env_pos").cast("int").alias("env_pos"),
        J.text(F.col("env"), "$.sid").alias("sid"),
        J.text(F.col("env"), "$.roomid").alias("roomid"),
        J.digit_seconds(F.col("env"), "$.time").alias("env_time"),
        F.coalesce(F.size(F.filter(items, lambda x: x.isNotNull() & ~F.is_variant_null(x))), F.lit(0))
        .cast("int").alias("n_items"),
        "env")
    return out, rejects


def envelope_items(envelopes: DataFrame, platform: str | list[str] | None = None,
                   item_type: str | list[str] | None = None) -> DataFrame:
    """One row per non-null item: positions, platform, envelope time, item type and the item."""
    env = envelopes
    if platform is not None:
        plats = [platform] if isinstance(platform, str) else platform
        env = env.where(F.col("sid").isin(plats))
    out = (env.select("record_id", "env_pos", "sid", "env_time",
                      F.posexplode(J.array_of(F.col("env"), "$.item")).alias("item_pos", "item"))
           .where(F.col("item").isNotNull() & ~F.is_variant_null(F.col("item")))
           .withColumn("item_pos", F.col("item_pos").cast("int"))
           .withColumn("item_type", J.text(F.col("item"), "$.type")))
    if item_type is not None:
        types = [item_type] if isinstance(item_type, str) else item_type
        out = out.where(F.col("item_type").isin(types))
    return out


def _timed(df: DataFrame, item_time: Column) -> DataFrame:
    ts = F.coalesce(item_time, F.col("env_time"))
    return df.withColumn("ts", ts)


def anchor_snapshots(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Main-platform audience snapshots, one row per ``scene_basic`` item."""
    items = _timed(envelope_items(envelopes, MAIN_PLATFORM, ANCHOR_TYPE), J.digit_seconds(F.col("item"), "$.time"))
    it = F.col("item")
    rows = (items.where(F.col("ts").isNotNull()).select(
        "record_id", "env_pos", "item_pos", F.col("sid").alias("platform_id"),
        J.text(it, "$.uid").alias("room_id"), J.text(it, "$.liveId").alias("live_id"),
        "ts", F.timestamp_seconds("ts").alias("ts_at"), day_key(F.col("ts")).alias("date"),
        F.coalesce(J.int_value(it, "$.onlineViewer"), F.lit(0)).alias("online_viewers"),
        F.coalesce(J.int_value(it, "$.totalViewer"), F.lit(0)).alias("total_viewers"),
        F.coalesce(J.int_value(it, "$.fansCount"), F.lit(0)).alias("fans_count"),
        F.coalesce(J.text(it, "$.nickname"), F.lit("")).alias("nickname"),
        F.coalesce(J.text(it, "$.title"), F.lit("")).alias("title")))
    rejects = _reject_frame(items.where(F.col("ts").isNull()), F.lit("no usable time"))
    return rows, rejects


GOODS_TEXT = ["promotion_id", "product_id", "title"]
GOODS_LONGS = ["sales_number", "platform_sales_number", "coupon", "platform_price"]
GOODS_DOUBLES = ["price", "min_price", "seckill_min_price"]


def _goods_entries(envelopes: DataFrame, platforms, item_fields: dict[str, Column]) -> DataFrame:
    """One row per non-null goods entry. Item-level fields are read before the goods
    list is exploded, so the (large) item value is not copied onto every goods row."""
    items = envelope_items(envelopes, platforms, GOODS_TYPE)
    slim = items.select("record_id", "env_pos", "item_pos", "sid", "env_time",
                        *[c.alias(n) for n, c in item_fields.items()],
                        J.array_of(F.col("item"), "$.goodsInfoList").alias("_gl"))
    return (slim.select(*[c for c in slim.columns if c != "_gl"], F.posexplode("_gl").alias("goods_pos", "g"))
            .where(F.col("g").isNotNull() & ~F.is_variant_null(F.col("g")))
            .withColumn("goods_pos", F.col("goods_pos").cast("int")))


def goods_snapshots(envelopes: DataFrame, more_counters: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Main-platform goods listings: one row per product in a ``scene_goods_infos`` item.

    Counters and prices are read leniently (numbers or numeric text, 0 when
    absent or junk); ``promote_remark`` stays null when absent; ``images`` is
    kept as JSON text. Redelivered copies are kept: they are separate records.
    ``more_counters`` names further whole numbers of an entry to add as columns.
    """
    it = F.col("item")
    fields = {"room_id": J.text(it, "$.uid"), "live_id": J.text(it, "$.liveId"),
              "_it_time": J.digit_seconds(it, "$.time")}
    entries = _timed(_goods_entries(envelopes, MAIN_PLATFORM, fields), F.col("_it_time"))
    gf = J.text_struct(F.col("g"), GOODS_TEXT + GOODS_LONGS + GOODS_DOUBLES + ["promote_remark", "images", *more_counters])
    typed = entries.where(F.col("ts").isNotNull()).select("*", gf.alias("t"))

    def t(c: str) -> Column:
        return F.col("t." + c)

    rows = typed.select(
        "record_id", "env_pos", "item_pos", "goods_pos", F.col("sid").alias("platform_id"), "room_id", "live_id",
        "ts", F.timestamp_seconds("ts").alias("ts_at"), day_key(F.col("ts")).alias("date"),
        *[t(c).alias(c) for c in GOODS_TEXT],
        *[F.coalesce(J.long_text(t(c)), F.lit(0).cast("bigint")).alias(c) for c in GOODS_LONGS],
        *[F.coalesce(J.double_text(t(c)), F.lit(0.0)).alias(c) for c in GOODS_DOUBLES],
        t("promote_remark").alias("promote_remark"), F.coalesce(t("images"), F.lit("[]")).alias("images"),
        *[F.coalesce(J.long_text(t(c)), F.lit(0).cast("bigint")).alias(c) for c in more_counters])
    rejects = _reject_frame(entries.where(F.col("ts").isNull()), F.lit("no usable time"))
    return rows, rejects


def _ms_to_s(v: Column, path: str) -> Column:
    ms = J.long_value(v, path)
    return F.floor(ms / 1000).cast("bigint")


def conform_platform_goods(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Goods listings of the secondary platforms in the main goods layout."""
    it = F.col("item")
    fields = {"_author": J.text(it, "$.AuthorId"), "_live": J.text(it, "$.LiveId"),
              "_ms": _ms_to_s(it, "$.TimeStamp"), "_s": J.long_value(it, "$.timestamp")}
    entries = _goods_entries(envelopes, ["p2", "p3"], fields)
    g, sid = F.col("g"), F.col("sid")
    p2_ts = F.coalesce(_ms_to_s(g, "$.timeStamp"), F.col("_ms"))
    p3_ts = F.coalesce(J.long_value(g, "$.timestamp"), F.col("_s"))
    ts = F.coalesce(F.when(sid == "p2", p2_ts).otherwise(p3_ts), F.col("env_time"))
    p2 = sid == "p2"
    shaped = entries.select(
        "record_id", "env_pos", "item_pos", "goods_pos", sid.alias("platform_id"),
        F.when(p2, J.text(g, "$.id")).otherwise(J.text(g, "$.promotion_id")).alias("promotion_id"),
        F.when(p2, F.coalesce(J.text(g, "$.userId"), F.col("_author")))
        .otherwise(J.text(g, "$.room_id")).alias("room_id"),
        F.when(p2, F.coalesce(J.text(g, "$.LiveId"), F.col("_live")))
        .otherwise(J.text(g, "$.live_id")).alias("live_id"),
        ts.alias("ts"),
        F.coalesce(F.when(p2, J.long_value(g, "$.soldNum")).otherwise(J.long_value(g, "$.sales_number")),
                   F.lit(0).cast("bigint")).alias("sales_number"),
        F.coalesce(F.when(p2, J.double_value(g, "$.localPrice")).otherwise(J.double_value(g, "$.min_price")),
                   F.lit(0.0)).alias("min_price"),
        F.coalesce(F.when(p2, J.double_value(g, "$.displayPrice")).otherwise(J.double_value(g, "$.price")),
                   F.lit(0.0)).alias("price"),
        F.when(p2, J.text(g, "$.localTitle")).otherwise(J.text(g, "$.title")).alias("title"))
    return shaped.where(F.col("ts").isNotNull()), _reject_frame(shaped.where(F.col("ts").isNull()),
                                                                 F.lit("no usable time"))


def conform_platform_anchors(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Anchor snapshots of the secondary platforms in the main anchor layout."""
    items = envelope_items(envelopes, ["p2", "p3"], ANCHOR_TYPE)
    it, sid = F.col("item"), F.col("sid")
    p2 = sid == "p2"
    ts = F.coalesce(F.when(p2, _ms_to_s(it, "$.TimeStamp")).otherwise(J.long_value(it, "$.timestamp")),
                    F.col("env_time"))
    shaped = items.select(
        "record_id", "env_pos", "item_pos", sid.alias("platform_id"),
        F.when(p2, J.text(it, "$.AuthorId")).otherwise(J.text(it, "$.room_id")).alias("room_id"),
        F.when(p2, J.text(it, "$.LiveId")).otherwise(J.text(it, "$.live_id")).alias("live_id"),
        ts.alias("ts"),
        F.when(p2, F.coalesce(J.int_value(it, "$.WatchCount"), F.lit(0))).alias("online_viewers"),
        F.when(~p2, F.coalesce(J.int_value(it, "$.PV"), F.lit(0))).alias("total_viewers"),
        F.when(p2, J.text(it, "$.Title")).otherwise(J.text(it, "$.title")).alias("title"))
    return shaped.where(F.col("ts").isNotNull()), _reject_frame(shaped.where(F.col("ts").isNull()),
                                                                 F.lit("no usable time"))


def fan_rankings(envelopes: DataFrame) -> DataFrame:
    """Ranked fans of each broadcast's newest fan snapshot.

    The newest snapshot per (room, live) is chosen with a partial ``max_by``,
    so only one candidate per group and task crosses the shuffle.
    """
    items = _timed(envelope_items(envelopes, MAIN_PLATFORM, FANS_TYPE), J.digit_seconds(F.col("item"), "$.time"))
    it = F.col("item")
    snaps = items.where(F.col("ts").isNotNull()).select(
        J.text(it, "$.uid").alias("room_id"), J.text(it, "$.liveId").alias("live_id"), "ts",
        F.struct("ts", "record_id", "env_pos", "item_pos").alias("k"),
        F.coalesce(J.json_text(it, "$.fansList"), F.lit("[]")).alias("fans"))
    newest = snaps.groupBy("room_id", "live_id").agg(F.max_by(F.struct("ts", "fans"), "k").alias("s"))
    fans = newest.select("room_id", "live_id", F.col("s.ts").alias("ts"),
                         F.posexplode(J.as_array(J.parse(F.col("s.fans")))).alias("fan_pos", "f"))
    f = F.col("f")
    return (fans.where(F.col("f").isNotNull() & ~F.is_variant_null(f))
            .select("room_id", "live_id", F.col("fan_pos").cast("int").alias("fan_pos"), "ts",
                    F.coalesce(J.int_value(f, "$.rank"), F.lit(0)).alias("fan_rank"),
                    J.text(f, "$.uid").alias("fan_id"), J.text(f, "$.nickname").alias("nickname"),
                    J.text(f, "$.fansClubLevel").alias("fans_club_level"),
                    F.coalesce(J.long_value(f, "$.dyCoinOut"), F.lit(0).cast("bigint")).alias("coin_out")))


def fan_profiles(envelopes: DataFrame) -> DataFrame:
    """The current profile of every fan, all from the newest fan list entry that names the fan.

    Entries without a usable time or fan id are ignored. The newest entry is chosen with
    a partial ``max_by``, so a fan in many lists costs one row per task.
    """
    items = _timed(envelope_items(envelopes, MAIN_PLATFORM, FANS_TYPE), J.digit_seconds(F.col("item"), "$.time"))
    entries = items.where(F.col("ts").isNotNull()).select(
        "record_id", "env_pos", "item_pos", "sid", "ts", F.posexplode(J.array_of(F.col("item"), "$.fansList")).alias("fan_pos", "f"))
    f = F.col("f")
    words = {c: F.coalesce(J.text(f, f"$.{c}"), F.lit("")) for c in ("nickname", "display_id", "gender", "level")}
    coins = F.coalesce(J.long_value(f, "$.dyCoinOut"), F.lit(0).cast("bigint"))
    newest = (entries.select(F.col("sid").alias("platform_id"), J.text(f, "$.uid").alias("from_id"),
                             F.struct(*[c.alias(n) for n, c in words.items()], coins.alias("coin_out"), "ts").alias("profile"),
                             F.struct("ts", "record_id", "env_pos", "item_pos", "fan_pos").alias("place"))
              .where("from_id != ''").groupBy("platform_id", "from_id").agg(F.max_by("profile", "place").alias("profile")))
    return newest.select("platform_id", "from_id", "profile.*", day_key(F.col("profile.ts")).alias("date"))


INTERACTION_KINDS = {1: "purchase_intent", 2: "chat", 3: "gift"}


def interaction_events(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed purchase-intent, chat and gift events from ``scene_chat`` items."""
    items = _timed(envelope_items(envelopes, MAIN_PLATFORM, INTERACTION_TYPE),
                   J.digit_seconds(F.col("item"), "$.time"))
    it = F.col("item")
    sub = J.int_value(it, "$.subType")
    kind = F.lit("other")
    for code, name in sorted(INTERACTION_KINDS.items(), reverse=True):
        kind = F.when(sub == code, name).otherwise(kind)
    gift_count = F.coalesce(J.int_value(it, "$.giftCount"), F.lit(0))
    gift_price = _numeric_text(J.text(it, "$.giftPrice"))
    rows = items.where(F.col("ts").isNotNull()).select(
        "record_id", "env_pos", "item_pos", J.text(it, "$.uid").alias("room_id"),
        J.text(it, "$.liveId").alias("live_id"), "ts", kind.alias("kind"),
        J.text(it, "$.fromId").alias("from_id"), J.text(it, "$.msgId").alias("msg_id"),
        J.text(it, "$.content").alias("content"), J.text(it, "$.gift_id").alias("gift_id"),
        gift_count.alias("gift_count"), gift_price.alias("gift_price"),
        (gift_count * gift_price).alias("gift_value"))
    return rows, _reject_frame(items.where(F.col("ts").isNull()), F.lit("no usable time"))


NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _numeric_text(t: Column) -> Column:
    """A decimal number written as text (trimmed); null for junk, '' or NaN-like words."""
    s = F.trim(t)
    return F.when(s.rlike(NUMERIC_TEXT), s.try_cast("double"))


# ---------------------------------------------------------------- chat feed

def chat_items(chat_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chat-and-gift feed records to one row per non-null item."""
    envelopes, rejects = decode_payloads(chat_feed.select("record_id", "payload"))
    env = envelopes.select("record_id", F.col("env_pos").cast("int").alias("env_pos"),
                           J.text(F.col("env"), "$.sid").alias("sid"),
                           J.text(F.col("env"), "$.roomid").alias("room_id"),
                           F.posexplode(J.array_of(F.col("env"), "$.item")).alias("item_pos", "item"))
    items = (env.where(F.col("item").isNotNull() & ~F.is_variant_null(F.col("item")))
             .withColumn("item_pos", F.col("item_pos").cast("int"))
             .withColumn("item_type", J.text(F.col("item"), "$.type"))
             .withColumn("ts", J.digit_seconds(F.col("item"), "$.time")))
    return items, rejects


def chat_messages(items: DataFrame) -> DataFrame:
    """Chat items: room, sender, time, content; rows without a time are kept with null ``ts``."""
    it = F.col("item")
    return items.where(F.col("item_type") == "chat").select(
        "record_id", "env_pos", "item_pos", F.col("sid").alias("platform_id"), "room_id",
        J.text(it, "$.fromid").alias("from_id"), J.text(it, "$.fromname").alias("from_name"),
        F.coalesce(J.text(it, "$.content"), F.lit("")).alias("content"), "ts",
        F.lit(1).alias("msg_count"))


def gift_events(items: DataFrame) -> DataFrame:
    """Gift items with value = count x unit price (null when either is unknown)."""
    it = F.col("item")
    unit_price = _numeric_text(J.text(it, "$.price"))
    count_text = F.trim(J.text(it, "$.count"))
    gift_count = F.when(count_text.rlike(r"^[0-9]{1,9}$"), count_text.cast("int"))
    return items.where(F.col("item_type") == "gift").select(
        "record_id", "env_pos", "item_pos", "room_id", J.text(it, "$.fromid").alias("from_id"),
        J.text(it, "$.giftid").alias("gift_id"), J.text(it, "$.giftname").alias("gift_name"), "ts",
        unit_price.alias("unit_price"), gift_count.alias("gift_count"),
        (gift_count * unit_price).alias("gift_price"))


CHAT_ROUTES = ["chat", "gift"]


def route_items(items: DataFrame) -> DataFrame:
    """Tag every item with exactly one route: 'chat', 'gift' or 'other'."""
    route = F.when(F.col("item_type").isin(CHAT_ROUTES), F.col("item_type")).otherwise(F.lit("other"))
    return items.select("record_id", "env_pos", "item_pos", "room_id", "item_type", route.alias("route"))


# ---------------------------------------------------------------- web requests

MIN_EPOCH_S = 946684800      # 2000-01-01T00:00:00Z
MAX_EPOCH_S = 4102444800     # 2100-01-01T00:00:00Z


def web_requests(request_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Request log records to typed rows; non-objects and records without a plausible time are rejected."""
    payload = F.col("payload")

    def per_record(v: Column) -> Column:
        ts = J.digit_seconds(v, "$.time")
        ok_obj = F.coalesce(J.is_object(v) & J.bracketed(payload), F.lit(False))
        ok_time = F.coalesce(ts.isNotNull() & (ts >= MIN_EPOCH_S) & (ts < MAX_EPOCH_S), F.lit(False))
        reason = (F.when(payload.isNull(), "null payload").when(v.isNull() | ~J.bracketed(payload), "malformed json")
                  .when(~ok_obj, "not an object").when(~ok_time, "no usable time"))
        return F.struct(
            reason.alias("reason"), F.coalesce(J.text(v, "$.url"), F.lit("")).alias("url"),
            J.text(v, "$.xhlid").alias("visitor_id"), F.coalesce(J.text(v, "$.ip"), F.lit("")).alias("ip"),
            ts.alias("ts"), J.json_text(v, "$.input").alias("input_json"))

    decoded = request_log.select("record_id", F.inline_outer(F.array(J.bind(J.parse(payload), per_record))))
    rows = decoded.where(F.col("reason").isNull()).select(
        "record_id", "url", "visitor_id", "ip", "ts", F.timestamp_seconds("ts").alias("ts_at"), "input_json")
    rejects = decoded.where(F.col("reason").isNotNull()).select("record_id", "reason")
    return rows, rejects


def dedupe_records(feed: DataFrame) -> DataFrame:
    """First arrival of each distinct payload, with the number of copies.

    Copies are grouped on a SHA-256 digest plus byte length rather than on the
    payload text, so the shuffle carries fixed-size keys; partial aggregation
    collapses hot repeated payloads before the exchange. Null payloads are
    never copies of each other.
    """
    keyed = feed.select("record_id", "arrived_at", "payload")
    digest = F.struct(F.sha2(F.col("payload"), 256), F.octet_length("payload"))
    grouped = (keyed.where(F.col("payload").isNotNull())
               .groupBy(digest.alias("d"))
               .agg(F.min(F.struct("record_id", "arrived_at")).alias("first"), F.count("*").alias("copies"))
               .select(F.col("first.record_id").alias("record_id"), F.col("first.arrived_at").alias("arrived_at"),
                       F.col("copies").cast("int").alias("copies")))
    nulls = keyed.where(F.col("payload").isNull()).select("record_id", "arrived_at", F.lit(1).alias("copies"))
    return grouped.unionByName(nulls)
