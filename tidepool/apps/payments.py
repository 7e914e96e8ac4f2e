"""Card payment jobs over ``card_transactions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.plans import payments as P
from tidepool.sources.tables import read_table


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def amount_every_three(spark, data_dir):
    """Sum and mean of every three payments per account."""
    return P.amount_every(_tx(spark, data_dir), 3)


def count_window_fold(spark, data_dir):
    """Every three payments folded into one text."""
    return P.count_window_fold(_tx(spark, data_dir), 3, "qh")


def running_sum(spark, data_dir):
    """Running total, minimum and maximum per account."""
    return P.running_sum(_tx(spark, data_dir))


def small_then_large(spark, data_dir):
    """Tiny payments directly followed by large ones within a minute."""
    return P.small_then_large(_tx(spark, data_dir))


def spend_report(spark, data_dir):
    """Hourly spend per account."""
    return P.spend_report(_tx(spark, data_dir))
