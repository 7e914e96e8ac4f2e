"""Streaming keyed-state alerts equal the batch alerts when the input arrives in one ordered batch."""

import tempfile

from tidepool.plans import sensors
from tidepool.sources.tables import read_table, stream_table
from tidepool.streaming.stateful import jump_alerts_stream


def test_stream_jump_alerts_equal_batch(spark, sf001):
    out, ckpt = tempfile.mkdtemp(prefix="alerts-"), tempfile.mkdtemp(prefix="alerts-ck-")
    q = (jump_alerts_stream(stream_table(spark, sf001, "sensor_readings")).writeStream.format("parquet")
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start(out))
    q.awaitTermination(300)
    got = sorted((r.reading_id, round(r.diff, 9)) for r in spark.read.parquet(out).collect())
    want = sorted((r.reading_id, round(r.diff, 9))
                  for r in sensors.jump_alerts(read_table(spark, sf001, "sensor_readings")).collect())
    assert got == want


def test_stream_rising_alerts_equal_batch_up_to_watermark(spark, sf001):
    from pyspark.sql import functions as F
    from tidepool.streaming.stateful import rising_alerts_stream
    out, ckpt = tempfile.mkdtemp(prefix="rising-"), tempfile.mkdtemp(prefix="rising-ck-")
    q = (rising_alerts_stream(stream_table(spark, sf001, "sensor_readings")).writeStream.format("parquet")
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start(out))
    q.awaitTermination(300)
    readings = read_table(spark, sf001, "sensor_readings")
    final_wm = readings.agg(F.max("reading_ms")).first()[0] - 60_000
    got = sorted((r.sensor_id, r.armed_ms, r.fire_ms) for r in spark.read.parquet(out).collect())
    batch = sorted((r.sensor_id, r.armed_ms, r.fire_ms) for r in sensors.rising_alerts(readings).collect())
    fired_late = [g for g in got if g[2] > final_wm]
    assert [g for g in got if g[2] <= final_wm] == [b for b in batch if b[2] <= final_wm]
    assert set(fired_late) <= set(batch), fired_late[:3]
    assert got


def test_stream_rule_alerts_equal_batch(spark, sf001):
    from tidepool.streaming.stateful import rule_alerts_stream
    out, ckpt = tempfile.mkdtemp(prefix="rules-"), tempfile.mkdtemp(prefix="rules-ck-")
    stream = rule_alerts_stream(stream_table(spark, sf001, "sensor_readings"),
                                stream_table(spark, sf001, "threshold_rules"))
    q = stream.writeStream.format("parquet").option("checkpointLocation", ckpt).trigger(availableNow=True).start(out)
    q.awaitTermination(300)
    got = sorted((r.reading_id, round(r.diff, 9), r.threshold) for r in spark.read.parquet(out).collect())
    want = sorted((r.reading_id, round(r.diff, 9), r.threshold) for r in sensors.rule_alerts(
        read_table(spark, sf001, "sensor_readings"), read_table(spark, sf001, "threshold_rules")).collect())
    assert got == want and got


def test_state_of_silent_sensors_expires(spark, tmp_path):
    """A sensor silent for over a minute starts afresh, and its state is gone until then."""
    schema = "reading_id long, sensor_id string, reading_ms long, temperature double"
    batches = [[(1, "a", 1_000, 50.0), (2, "b", 1_000, 50.0), (3, "a", 2_000, 50.5)], [(4, "b", 50_000, 51.0)], [(5, "b", 90_000, 51.5)],
               [(6, "b", 100_000, None), (7, "a", 110_000, 50.6)], [(8, "a", 120_000, 51.0), (9, "b", 190_000, 51.6)]]
    held = []
    for n, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/readings")
        alerts = jump_alerts_stream(spark.readStream.schema(schema).parquet(f"{tmp_path}/readings"), idle_ms=60_000, delay="1 second")
        alerts.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start(
            f"{tmp_path}/alerts").awaitTermination()
        state = spark.read.format("statestore").option("stateVarName", "prev").load(f"{tmp_path}/checkpoint")
        held.append({r.key.sensor_id for r in state.select("key").collect()})
    assert held[:3] == [{"a", "b"}, {"a", "b"}, {"b"}]
    got = sorted((r.reading_id, r["diff"]) for r in spark.read.parquet(f"{tmp_path}/alerts").collect())
    want = sensors.jump_alerts(spark.createDataFrame(sum(batches, []), schema), idle_ms=60_000).collect()
    assert got == sorted((r.reading_id, r["diff"]) for r in want) and (7, 50.6) in got
