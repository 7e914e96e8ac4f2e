"""Feed ingestion jobs over the ``feed_messages``, ``chat_feed`` and ``request_log`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.plans import ingest
from tidepool.sources.tables import read_table


def feed_envelopes(spark: SparkSession, data_dir: str, item_types: list[str] | None = None) -> DataFrame:
    feed = read_table(spark, data_dir, "feed_messages", ["record_id", "payload"])
    return ingest.decode_envelopes(feed, item_types)[0]


def goods(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.goods_snapshots(feed_envelopes(spark, data_dir, [ingest.GOODS_TYPE]))[0]


def anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.anchor_snapshots(feed_envelopes(spark, data_dir, [ingest.ANCHOR_TYPE]))[0]


def chat_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.chat_items(read_table(spark, data_dir, "chat_feed", ["record_id", "payload"]))[0]


def chat_messages_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.chat_messages(chat_items(spark, data_dir))


def gift_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.gift_events(chat_items(spark, data_dir))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.web_requests(read_table(spark, data_dir, "request_log", ["record_id", "payload"]))[0]


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per envelope: record, position, platform, room, envelope time and item count."""
    return feed_envelopes(spark, data_dir).drop("env")


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records whose payload is not a JSON object or array, with the reason."""
    return ingest.decode_envelopes(read_table(spark, data_dir, "feed_messages", ["record_id", "payload"]))[1]


def anchor_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-platform audience snapshots."""
    return anchors(spark, data_dir)


def goods_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-platform goods listing snapshots."""
    return goods(spark, data_dir)


def conform_platform_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secondary-platform goods in the main layout."""
    return ingest.conform_platform_goods(feed_envelopes(spark, data_dir, [ingest.GOODS_TYPE]))[0]


def conform_platform_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secondary-platform anchor snapshots in the main layout."""
    return ingest.conform_platform_anchors(feed_envelopes(spark, data_dir, [ingest.ANCHOR_TYPE]))[0]


def fan_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked fans of each broadcast's newest fan snapshot."""
    return ingest.fan_rankings(feed_envelopes(spark, data_dir, [ingest.FANS_TYPE]))


def fan_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest profile of every fan in the fan lists."""
    return ingest.fan_profiles(feed_envelopes(spark, data_dir, [ingest.FANS_TYPE]))


def interaction_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchase-intent, chat and gift events from the commerce feed."""
    return ingest.interaction_events(feed_envelopes(spark, data_dir, [ingest.INTERACTION_TYPE]))[0]


def chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat messages of the chat-and-gift feed."""
    return chat_messages_rows(spark, data_dir)


def gift_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gift events with their value."""
    return gift_rows(spark, data_dir)


def route_chat_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chat-feed item tagged with its branch."""
    return ingest.route_items(chat_items(spark, data_dir))


def web_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed web request rows."""
    return requests(spark, data_dir)


def dedupe_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of every distinct feed payload, with its number of copies."""
    return ingest.dedupe_records(read_table(spark, data_dir, "feed_messages", ["record_id", "arrived_at", "payload"]))
