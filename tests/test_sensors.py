"""Sensor jobs against reference SQL, and stateful ones against brute-force replays."""

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck
from tidepool.apps import sensors
from tidepool.plans import sensors as S
from tidepool.plans import sensors_sql as Q
from tidepool.sources.tables import read_table

CASES = [
    (sensors.celsius_readings, Q.CELSIUS_READINGS_SQL),
    (sensors.average_temperature, Q.AVERAGE_TEMPERATURE_SQL),
    (sensors.jump_alerts, Q.JUMP_ALERTS_SQL),
    (sensors.jump_alerts_idle, Q.JUMP_ALERTS_IDLE_SQL),
    (sensors.reading_rule_asof, Q.READING_RULE_ASOF_SQL),
    (sensors.rule_alerts, Q.RULE_ALERTS_SQL),
    (sensors.gated_readings, Q.GATED_READINGS_SQL),
    (sensors.fire_alerts, Q.FIRE_ALERTS_SQL),
    (sensors.freezing_alarms, Q.FREEZING_ALARMS_SQL),
    (sensors.exceedance_counts, Q.EXCEEDANCE_COUNTS_SQL),
    (sensors.latest_window_max, Q.LATEST_WINDOW_MAX_SQL),
    (sensors.sensor_room_lookup, Q.SENSOR_ROOM_LOOKUP_SQL),
    (sensors.late_readings, Q.LATE_READINGS_SQL),
    (sensors.lateness_audit, Q.LATENESS_AUDIT_SQL),
    (sensors.window_late_output, Q.WINDOW_LATE_OUTPUT_SQL),
    (sensors.window_stats, Q.WINDOW_STATS_SQL),
    (sensors.window_span, Q.WINDOW_SPAN_SQL),
    (sensors.window_extreme_reading, Q.WINDOW_EXTREME_READING_SQL),
    (sensors.reading_sessions, Q.READING_SESSIONS_SQL),
    (sensors.global_window_average, Q.GLOBAL_WINDOW_AVERAGE_SQL),
    (sensors.running_hottest_reading, Q.RUNNING_HOTTEST_READING_SQL),
    (sensors.hottest_reading_per_sensor, Q.HOTTEST_READING_PER_SENSOR_SQL),
    (sensors.readings_summary, Q.READINGS_SUMMARY_SQL),
    (sensors.average_every_three, Q.AVERAGE_EVERY_THREE_SQL),
    (sensors.sliding_count_window, Q.SLIDING_COUNT_WINDOW_SQL),
    (sensors.running_concat, Q.RUNNING_CONCAT_SQL),
]


def test_running_concat_example(spark):
    df = spark.createDataFrame([(1, "a", 10, 3), (2, "a", 20, 5), (3, "a", 30, 7)],
                               "switch_id long, sensor_id string, switch_ms long, duration_ms long")
    assert S.switch_duration_history(df).orderBy("switch_id").collect()[-1].text == "Contains:3 and 5 and 7"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def _seconds_example(spark):
    # The made-up arrival sequence used to explain watermarks: event seconds 1, 12, 16, 8, 21, 9, 15.
    secs = [1, 12, 16, 8, 21, 9, 15]
    return spark.createDataFrame([(i + 1, "s", s * 1000, 1.0) for i, s in enumerate(secs)],
                                 "reading_id long, sensor_id string, reading_ms long, temperature double")


def test_late_readings_example(spark):
    late = sorted(r.reading_ms // 1000 for r in S.late_readings(_seconds_example(spark)).collect())
    assert late == [8, 9, 15]


def test_window_late_output_example(spark):
    counts, diverted = S.window_late_output(_seconds_example(spark))
    assert sorted(r.reading_ms // 1000 for r in diverted.collect()) == [8, 9]
    got = {r.window_start.timestamp() if hasattr(r.window_start, "timestamp") else r.window_start: r.n
           for r in counts.collect()}
    assert sorted(got.values()) == [1, 1, 3]


def test_window_with_updates_example(spark):
    rows = sorted((r.window_start.second if r.window_start.second else 0, r.emit_no, r.kind, r.n)
                  for r in S.window_updates(_seconds_example(spark)).collect())
    assert rows == [(0, 1, "first", 1), (0, 2, "update", 2), (10, 1, "first", 3), (20, 1, "first", 1)]


def _replay_rising(rows, duration=1000):
    """Brute-force replay of the rising-temperature timer, one sensor at a time."""
    out = []
    by = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by.setdefault(r[0], []).append(r)
    for sensor, rs in by.items():
        prev, armed = 0.0, None
        for _, ms, _, t in rs:
            if armed is not None and ms >= armed + duration:
                out.append((sensor, armed, armed + duration))
                armed = None
            if prev != 0.0:
                if t > prev and armed is None:
                    armed = ms
                elif t < prev:
                    armed = None
            prev = t
        if armed is not None:
            out.append((sensor, armed, armed + duration))
    return sorted(out)


def test_rising_alerts_matches_replay(spark, sf001):
    readings = read_table(spark, sf001, "sensor_readings").where("temperature IS NOT NULL")
    rows = [(r.sensor_id, r.reading_ms, r.reading_id, r.temperature) for r in readings.collect()]
    got = sorted((r.sensor_id, r.armed_ms, r.fire_ms) for r in S.rising_alerts(readings).collect())
    assert got == _replay_rising(rows)
    assert got


def test_rising_alerts_small(spark):
    # Made-up readings: rise arms, a fall cancels, a rise re-arms and fires with no further row.
    rows = [(1, "a", 0, 5.0), (2, "a", 100, 6.0), (3, "a", 500, 4.0), (4, "a", 600, 7.0), (5, "a", 700, 8.0)]
    df = spark.createDataFrame(rows, "reading_id long, sensor_id string, reading_ms long, temperature double")
    got = [(r.armed_ms, r.fire_ms, r.message) for r in S.rising_alerts(df).collect()]
    assert got == [(600, 1600, "Temperature of sensor 'a' monotonically increased for 1 second.")]


def test_rising_alerts_on_long_climbs(spark):
    """Made-up sensors: long climbs that fire many times, equal times and temperatures, falls at the firing, zeros."""
    rng = random.Random(4)
    rows = []
    for sensor, falls in (("steady", 0.0), ("calm", 0.02), ("wild", 0.3)):
        ms, t = 0, -2.0
        for _ in range(1500):
            ms += rng.choice([0, 50, 250, 500, 1000])
            t += -1.0 if rng.random() < falls else rng.choice([0.0, 0.5])
            rows.append((sensor, ms, len(rows), t))
    df = spark.createDataFrame(rows, "sensor_id string, reading_ms long, reading_id long, temperature double")
    got = sorted((r.sensor_id, r.armed_ms, r.fire_ms) for r in S.rising_alerts(df).collect())
    assert got == _replay_rising(rows) and len({r[0] for r in got}) == 3
    assert S.rising_alerts(df.limit(0)).collect() == []


def test_chunking_does_not_change_results(spark):
    # Made-up readings of one sensor spread over several hour chunks.
    rows = [(i, "hot", i * 1_000_000, float((i * 7) % 11)) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "reading_id long, sensor_id string, reading_ms long, temperature double")
    prev, out = 0.0, []
    for rid, _, _, t in rows:
        if abs(t - prev) > 1.7:
            out.append(rid)
        prev = t
    assert sorted(r.reading_id for r in S.jump_alerts(df).collect()) == out
    hot = [r.hottest_reading_id for r in S.running_hottest_reading(df).orderBy("reading_id").collect()]
    best, expect = None, []
    for rid, _, _, t in rows:
        if best is None or t >= best[1]:
            best = (rid, t)
        expect.append(best[0])
    assert hot == expect


def _early(rows):
    return sorted((r.sensor_id, r.window_end.timestamp(), r.eval_time.timestamp(), r.reading_count, r.is_final) for r in rows)


def test_early_results_follow_arrival(spark):
    """The watermark goes 95.1, 95.1, 98, 98, 125.5 (five seconds behind); the last reading of sensor a is too late."""
    rows = [(1, "a", 100_100), (2, "a", 96_000), (3, "b", 103_000), (4, "a", 101_000), (5, "b", 130_500), (6, "a", 119_000)]
    df = spark.createDataFrame([(*r, 1.0) for r in rows], "reading_id long, sensor_id string, reading_ms long, temperature double")
    found = _early(S.early_results(df).collect())
    assert found == [("a", 120, 96, 2, False), ("a", 120, 99, 3, False), ("a", 120, 120, 3, True),
                     ("b", 120, 96, 1, False), ("b", 120, 99, 1, False), ("b", 120, 120, 1, True),
                     ("b", 150, 99, 1, False), ("b", 150, 126, 1, False), ("b", 150, 150, 1, True)]
    # The same readings in order of time: the window's counts grow later.
    again = df.withColumn("reading_id", F.col("reading_ms"))
    assert _early(S.early_results(again).collect()) != found


def test_kmeans_profiles(spark, sf001):
    out = sensors.kmeans_sensor_profiles(spark, sf001).collect()
    assert len({r.sensor_id for r in out}) == len(out) > 0
    assert all(r.cluster is not None for r in out)
