"""Web traffic jobs over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.apps.feeds import requests
from tidepool.plans import traffic


def visitor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct URLs per visitor and minute."""
    return traffic.visitor_activity(requests(spark, data_dir))


def visitor_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct URLs per visitor over five-minute windows sliding by a minute."""
    return traffic.visitor_sliding_activity(requests(spark, data_dir))


def rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block decisions per visitor-minute and tier."""
    return traffic.rate_limit(traffic.visitor_activity(requests(spark, data_dir)))


def blocked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that the blocklist would have refused."""
    return traffic.blocked_requests(requests(spark, data_dir))


def blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-value entries for blocked visitors, latest window per visitor."""
    return traffic.blocklist_entries(traffic.rate_limit(traffic.visitor_activity(requests(spark, data_dir))))


def request_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search documents of every request."""
    return traffic.request_documents(requests(spark, data_dir))


def approx_url_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per URL and hour."""
    return traffic.approx_url_visitors(requests(spark, data_dir))


def visitor_url_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages per visitor and hour in visit order."""
    return traffic.visitor_url_trail(requests(spark, data_dir))


def request_minute_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests packed per minute and shard for bulk writing."""
    return traffic.request_minute_batches(requests(spark, data_dir))
