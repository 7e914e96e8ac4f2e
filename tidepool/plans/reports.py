"""Sales reports built on bucketed sales: rankings, weekly, monthly and period-over-period views."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.dates import lookback_periods, month_bounds, utc_date, week_end_sunday, week_number, \
    weekday_sunday0


def units_per(bucketed: DataFrame, keys: list[str]) -> DataFrame:
    return bucketed.groupBy(*keys).agg(F.sum("sn_add").alias("units"))


def top_promotions_per_room(bucketed: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-selling promotions of each room (ties by promotion id).

    ``row_number() <= n`` is planned with a per-partition group limit, so
    each task keeps only its top ``n`` per room before the final ranking.
    """
    units = units_per(bucketed, ["room_id", "promotion_id"])
    w = Window.partitionBy("room_id").orderBy(F.col("units").desc(), F.col("promotion_id").asc())
    return units.select("room_id", F.row_number().over(w).alias("rank_no"), "promotion_id", "units") \
        .where(F.col("rank_no") <= n)


def top_selling_promotions(bucketed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` promotions with the most units overall (a global top-k: each task keeps ``n`` rows)."""
    units = units_per(bucketed, ["promotion_id"])
    top = units.orderBy(F.col("units").desc(), F.col("promotion_id").asc()).limit(n)
    w = Window.orderBy(F.col("units").desc(), F.col("promotion_id").asc())
    return top.select(F.row_number().over(w).alias("rank_no"), "promotion_id", "units")


def weekly_sales(bucketed: DataFrame) -> DataFrame:
    """Daily units per promotion with weekday (Sunday 0), reporting week bounds and week number."""
    daily = bucketed.groupBy("promotion_id", utc_date(F.col("time_t")).alias("d")).agg(F.sum("sn_add").alias("units"))
    week_end = week_end_sunday(F.col("d"))
    return daily.select("promotion_id", "d", "units", weekday_sunday0(F.col("d")).alias("weekday"),
                        F.date_sub(week_end, 6).alias("week_start"), week_end.alias("week_end"),
                        week_number(F.col("d")).alias("week_no"))


def monthly_sales(bucketed: DataFrame) -> DataFrame:
    """Units per promotion and calendar month with the month's bounds."""
    month = F.trunc(utc_date(F.col("time_t")), "month")
    monthly = bucketed.groupBy("promotion_id", month.alias("m")).agg(F.sum("sn_add").alias("units"))
    b = month_bounds(F.col("m"))
    return monthly.select("promotion_id", *[c.alias(n) for n, c in b.items()], "units")


def period_over_period_sales(bucketed: DataFrame, end: str | _dt.date = "2026-03-05", back: int = 29) -> DataFrame:
    """Units per promotion in ``[end-back, end]`` against the equally long period before it."""
    end_col = F.lit(end if isinstance(end, str) else end.isoformat()).cast("date")
    p = lookback_periods(end_col, back)
    d = utc_date(F.col("time_t"))
    in_cur = (d >= p["current_start"]) & (d <= p["current_end"])
    in_prev = (d >= p["previous_start"]) & (d <= p["previous_end"])
    agg = bucketed.where(in_cur | in_prev).groupBy("promotion_id").agg(
        F.sum(F.when(in_cur, F.col("sn_add")).otherwise(0)).alias("current_units"),
        F.sum(F.when(in_prev, F.col("sn_add")).otherwise(0)).alias("previous_units"))
    return agg.select("promotion_id", p["current_start"].alias("current_start"),
                      p["previous_start"].alias("previous_start"),
                      F.col("current_units").cast("bigint").alias("current_units"),
                      F.col("previous_units").cast("bigint").alias("previous_units"),
                      (F.col("current_units") - F.col("previous_units")).cast("bigint").alias("change"))
