"""Live-commerce sales jobs over the commerce feed and the manual fix tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.apps.feeds import anchors, goods
from tidepool.plans import commerce
from tidepool.session import checkpoint_root
from tidepool.sources.tables import read_table


def bucketed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per listing and five-minute bucket, at the effective price, with the room's audience."""
    return commerce.bucketed_sales(goods(spark, data_dir), anchors(spark, data_dir))


def bucketed_platform_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketed sales on the platform counter, without placeholder prices."""
    return commerce.bucketed_platform_sales(goods(spark, data_dir), anchors(spark, data_dir))


def attribute_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged, audience-shared and capped sales with manual fixes applied."""
    # Both bucketed variants read these aggregates several times: materialize them once.
    checkpoint_root(spark)
    buckets = commerce.listing_buckets(goods(spark, data_dir)).checkpoint()
    audience = commerce.audience_per_bucket(anchors(spark, data_dir)).checkpoint()
    return commerce.attribute_sales(commerce.bucketed_sales_from(buckets, audience),
                                    commerce.bucketed_platform_sales_from(buckets, audience),
                                    read_table(spark, data_dir, "sales_fixes"),
                                    read_table(spark, data_dir, "price_fixes"))


def effective_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price a buyer pays per promotion."""
    return commerce.effective_price(goods(spark, data_dir))


def extract_promo_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric terms of every distinct promotion remark."""
    return commerce.extract_promo_terms(goods(spark, data_dir))


def snapshot_sales_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold from every goods snapshot to the listing's next one."""
    return commerce.snapshot_sales_delta(goods(spark, data_dir))


def latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest sales reading per listing and ten-minute window sliding by one minute."""
    return commerce.latest_sales(goods(spark, data_dir))


def sales_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold within each ten-minute sliding window per listing."""
    return commerce.sales_increment(goods(spark, data_dir))


def audience_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak audience per room, broadcast and ten-minute sliding window."""
    return commerce.audience_peak(anchors(spark, data_dir))


def sales_with_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest sales per window with the promotion's price over that window."""
    return commerce.sales_with_price(goods(spark, data_dir))


def sales_with_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales increments full-joined to audience peaks."""
    return commerce.sales_with_audience(goods(spark, data_dir), anchors(spark, data_dir))


def sales_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotions whose sales moved within a 48-hour window sliding by one minute."""
    return commerce.sales_movers(goods(spark, data_dir))


def sales_movers_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24-hour variant of the sales movers."""
    return commerce.sales_movers(goods(spark, data_dir), size_s=24 * 3600)


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales increments with the listing's sales curve and units since its first window."""
    return commerce.sales_trend(commerce.sales_increment(goods(spark, data_dir)))


def product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing and hour window: newest attributes, lowest price, sales curve and dates."""
    return commerce.product_profile(goods(spark, data_dir))
