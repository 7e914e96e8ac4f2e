"""Streams of windows equal their batch forms over several batches and a restart."""

import random

import pytest
from pyspark.sql import functions as F

from tidepool.plans import sensors
from tidepool.streaming import windowed

GOODS = ("platform_id string, promotion_id string, room_id string, live_id string, ts long, record_id long, env_pos int, item_pos int, "
         "goods_pos int, sales_number long, min_price double")
ANCHORS = "platform_id string, room_id string, live_id string, ts long, online_viewers int, total_viewers int"


def made_up_feed():
    """Two hours of two rooms: one sells all the time, the other has gaps, and neither always has both sides."""
    rng, goods, anchors = random.Random(4), [], []
    for n, ts in enumerate(range(0, 7200, 20)):
        if ts % 3000 < 2000:
            goods.append(("p1", rng.choice("xy"), "busy", "l1", ts + rng.randrange(4), n, 0, 0, 0, n * 3 % 50, rng.choice([None, 5.0, 7.0])))
        if ts % 2000 < 900:
            anchors.append(("p1", rng.choice(["busy", "quiet", None]), "l1", ts, rng.randrange(99), n))
        if ts % 1300 < 100:
            goods.append(("p1", "z", "quiet", None, ts, n, 0, 0, 1, n, 1.0))
    return goods, anchors


def add_files(spark, folder, rows, schema, first, last, n=2):
    """Rows from ``first`` to ``last`` seconds as files of a stream, oldest first."""
    step = (last - first) // n
    for start in range(first, last, step):
        part = [r for r in rows if start <= r[schema.split(", ").index("ts long")] < start + step]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)


def test_maxima_are_readable_between_batches(spark, tmp_path):
    schema = "reading_id long, sensor_id string, reading_ms long, temperature double"
    batches = [[(1, "a", 1_000, 70.0), (2, "a", 9_999, 75.0), (3, "b", 5_000, None)], [(4, "a", 10_000, 60.0), (5, "b", 500, 50.0)],
               [(6, "a", 3_000, 99.0), (7, "a", 12_000, 61.0)]]
    seen = []
    for batch in batches:
        seen += batch
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/readings")
        readings = spark.readStream.schema(schema).parquet(f"{tmp_path}/readings")
        windowed.keep_latest_maxima(readings, f"{tmp_path}/checkpoint").awaitTermination()
        found = windowed.latest_maxima(spark, f"{tmp_path}/checkpoint")
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, sensors.latest_window_max(spark.createDataFrame(seen, schema)).collect()))
    assert found.where("sensor_id = 'a'").first().max_temperature == 61.0
