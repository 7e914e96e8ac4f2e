"""Windowed aggregates on streams: joined with each other, and readable while they run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.dates import minute_key
from tidepool.plans import commerce, sensors


def _windows(rows: DataFrame, keys: list[str], aggs: list[Column], size_s: int, step_s: int, delay: str) -> DataFrame:
    timed = rows.withColumn("_time", F.timestamp_seconds("ts")).withWatermark("_time", delay)
    return timed.groupBy(F.window("_time", f"{size_s} seconds", f"{step_s} seconds").alias("window"), *keys).agg(*aggs)


def sales_with_audience(goods: DataFrame, anchors: DataFrame, size_s: int = commerce.WINDOW_S, step_s: int = commerce.STEP_S,
                        delay: str = "5 seconds") -> DataFrame:
    """Sales increments joined to audience peaks of two streams; columns and values as in ``commerce.sales_with_audience``.

    Both sides are final when the slower stream's watermark has passed a window's end. Only
    then are its rows joined and given out, once, those without a partner too. Rows later
    than ``delay`` are left out. State holds the open windows alone.
    """
    sales = _windows(goods, ["platform_id", *commerce.G], [
        F.max(commerce.latest_key()).alias("latest"), F.min(commerce.earliest_key()).alias("earliest"), F.min("min_price").alias("min_price")],
        size_s, step_s, delay)
    sales = sales.select("room_id", "live_id", "window", minute_key(F.col("latest.ts")).alias("minute_key"), "promotion_id",
                         F.col("latest.sales_number").alias("sales_number"),
                         (F.col("latest.sales_number") - F.col("earliest.sales_number")).alias("sales_inc"), "min_price")
    audience = _windows(anchors, ["platform_id", "room_id", "live_id"], [
        F.max("online_viewers").alias("max_online_viewers"), F.max("total_viewers").alias("max_total_viewers"), F.max("ts").alias("latest")],
        size_s, step_s, delay)
    audience = audience.select("room_id", "live_id", "window", minute_key(F.col("latest")).alias("minute_key"), "max_online_viewers",
                               "max_total_viewers")
    keys = ["room_id", "live_id", "minute_key"]
    left, right = sales.alias("s"), audience.alias("a")
    # Windows are compared plainly, since Spark takes the watermark from them.
    same = F.col("s.window") == F.col("a.window")
    for key in keys:
        same &= F.col(f"s.{key}").eqNullSafe(F.col(f"a.{key}"))
    window, room, live, minute = (F.coalesce(f"s.{c}", f"a.{c}") for c in ["window", *keys])
    return left.join(right, same, "full").select(
        room.alias("room_id"), live.alias("live_id"), window["start"].alias("window_start"), window["end"].alias("window_end"),
        minute.alias("minute_key"), "promotion_id", "sales_number", "sales_inc", "min_price", "max_online_viewers", "max_total_viewers")


def keep_latest_maxima(readings: DataFrame, checkpoint: str, available_now: bool = True):
    """Keep every sensor's latest ten-second maximum as the state of a stream, for ``latest_maxima`` to read.

    The table lives in the checkpoint's state store; nothing else is written.
    """
    writer = sensors.latest_window_max(readings).writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def latest_maxima(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The table that ``keep_latest_maxima`` holds, as of its last finished batch, also while the stream runs.

    Filter by ``sensor_id`` to look up single sensors.
    """
    state = spark.read.format("statestore").load(checkpoint)
    latest = F.col("value")[state.schema["value"].dataType.names[0]]
    return state.select("key.sensor_id", latest["window_end"].alias("window_end"), latest["temperature"].alias("max_temperature"))
