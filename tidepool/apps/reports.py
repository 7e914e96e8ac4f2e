"""Sales report jobs built on the bucketed sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.apps import feeds
from tidepool.apps.commerce import attribute_sales
from tidepool.apps.feeds import anchors, goods
from tidepool.plans import commerce, feed_reports, ingest, reports
from tidepool.sources.tables import read_table


def _bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.bucketed_sales(goods(spark, data_dir), anchors(spark, data_dir))


def top_promotions_per_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-selling promotions of each room."""
    return reports.top_promotions_per_room(_bucketed(spark, data_dir))


def top_selling_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling promotions overall."""
    return reports.top_selling_promotions(_bucketed(spark, data_dir))


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units per promotion with reporting-week labels."""
    return reports.weekly_sales(_bucketed(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per promotion and month with the month's bounds."""
    return reports.monthly_sales(_bucketed(spark, data_dir))


def period_over_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per promotion in the last 30 days against the 30 days before."""
    return reports.period_over_period_sales(_bucketed(spark, data_dir))


def platform_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All selling platforms day by day: broadcasts, listings, units, turnover and peak audience."""
    columns = [*feed_reports.LISTING, "ts", "sales_number", "min_price"]
    viewers = ["platform_id", "room_id", "live_id", "ts", "online_viewers", "total_viewers"]
    return feed_reports.platform_daily_report(
        goods(spark, data_dir).select(*columns).unionByName(feeds.conform_platform_goods(spark, data_dir).select(*columns)),
        anchors(spark, data_dir).select(*viewers).unionByName(feeds.conform_platform_anchors(spark, data_dir).select(*viewers)))


def flash_sale_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each flash sale sold against the equally long time before it."""
    envelopes = feeds.feed_envelopes(spark, data_dir, [ingest.GOODS_TYPE])
    return feed_reports.flash_sale_lift(ingest.goods_snapshots(envelopes, ("seckill_start_time", "seckill_end_time"))[0])


def broadcast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time span, audience, sales, best seller and interactions of every broadcast."""
    return feed_reports.broadcast_report(anchors(spark, data_dir), attribute_sales(spark, data_dir), feeds.interaction_events(spark, data_dir),
                                         feeds.dedupe_feed_records(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly volume, faults, delays and silences of the commerce feed."""
    feed = read_table(spark, data_dir, "feed_messages", ["record_id", "topic", "arrived_at", "payload"])
    envelopes, rejects = ingest.decode_envelopes(feed)
    return feed_reports.feed_health(feed, envelopes, rejects, ingest.dedupe_records(feed))
