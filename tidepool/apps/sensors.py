"""Sensor jobs over ``sensor_readings`` and its rule, switch, smoke and site tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.plans import sensors as S
from tidepool.sources.tables import read_table


def _r(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def celsius_readings(spark, data_dir):
    """Readings in Celsius."""
    return S.celsius_readings(_r(spark, data_dir))


def average_temperature(spark, data_dir):
    """Mean Celsius per sensor and second."""
    return S.average_temperature(_r(spark, data_dir))


def jump_alerts(spark, data_dir):
    """Jumps of more than 1.7 degrees from the previous reading."""
    return S.jump_alerts(_r(spark, data_dir), 1.7)


def jump_alerts_idle(spark, data_dir):
    """Jumps over 1.5 degrees; a sensor idle for an hour starts over."""
    return S.jump_alerts(_r(spark, data_dir), 1.5, idle_ms=3_600_000)


def rule_alerts(spark, data_dir):
    """Jumps over per-sensor thresholds from the rule log."""
    return S.rule_alerts(_r(spark, data_dir), read_table(spark, data_dir, "threshold_rules"))


def reading_rule_asof(spark, data_dir):
    """Each reading with the rule in force at its time."""
    return S.reading_rule_asof(_r(spark, data_dir), read_table(spark, data_dir, "threshold_rules"))


def rising_alerts(spark, data_dir):
    """Temperatures that keep rising for a second."""
    return S.rising_alerts(_r(spark, data_dir))


def gated_readings(spark, data_dir):
    """Readings let through by open switches."""
    return S.gated_readings(_r(spark, data_dir), read_table(spark, data_dir, "gate_switches"))


def fire_alerts(spark, data_dir):
    """Hot readings while the smoke level is High."""
    return S.fire_alerts(_r(spark, data_dir), read_table(spark, data_dir, "smoke_signals"))


def freezing_alarms(spark, data_dir):
    """Freezing alarms (the side output)."""
    return S.freezing_alarms(_r(spark, data_dir))[1]


def exceedance_counts(spark, data_dir):
    """Running counts of readings above 10 degrees per sensor and shard."""
    return S.exceedance_counts(_r(spark, data_dir))


def latest_window_max(spark, data_dir):
    """Each sensor's latest ten-second maximum."""
    return S.latest_window_max(_r(spark, data_dir))


def sensor_room_lookup(spark, data_dir):
    """Readings with the sensor's room."""
    return S.sensor_room_lookup(_r(spark, data_dir), read_table(spark, data_dir, "sensor_sites"))


def late_readings(spark, data_dir):
    """Readings that arrived behind the watermark."""
    return S.late_readings(_r(spark, data_dir))


def lateness_audit(spark, data_dir):
    """Every reading with the watermark it met."""
    return S.lateness_audit(_r(spark, data_dir))


def window_late_output(spark, data_dir):
    """Counts per sensor and ten-second window without rows of closed windows."""
    return S.window_late_output(_r(spark, data_dir))[0]


def window_with_updates(spark, data_dir):
    """Window counts with first and late-update firings."""
    return S.window_updates(_r(spark, data_dir))


def early_results(spark, data_dir):
    """Partial counts for every second of watermark progress and a final count per 30-second window."""
    return S.early_results(_r(spark, data_dir))


def window_stats(spark, data_dir):
    """Count, sum, min, max and mean per sensor and five-second window."""
    return S.window_stats(_r(spark, data_dir))


def window_span(spark, data_dir):
    """Readings and first/last time per sensor and three-second window."""
    return S.window_span(_r(spark, data_dir))


def window_extreme_reading(spark, data_dir):
    """Hottest reading per sensor and five-second window."""
    return S.window_extreme_reading(_r(spark, data_dir))


def reading_sessions(spark, data_dir):
    """Sessions of readings at most five seconds apart."""
    return S.reading_sessions(_r(spark, data_dir))


def global_window_average(spark, data_dir):
    """Average over all sensors per second."""
    return S.global_window_average(_r(spark, data_dir))


def running_hottest_reading(spark, data_dir):
    """The sensor's hottest reading so far, per reading."""
    return S.running_hottest_reading(_r(spark, data_dir))


def hottest_reading_per_sensor(spark, data_dir):
    """Each sensor's hottest reading."""
    return S.hottest_reading_per_sensor(_r(spark, data_dir))


def readings_summary(spark, data_dir):
    """Whole-table reading totals."""
    return S.readings_summary(_r(spark, data_dir))


def average_every_three(spark, data_dir):
    """Mean of every three consecutive readings per sensor."""
    return S.average_every(_r(spark, data_dir), 3)


def sliding_count_window(spark, data_dir):
    """Every second reading, the sum of the last five."""
    return S.sliding_sums(_r(spark, data_dir), 5, 2)


def kmeans_sensor_profiles(spark, data_dir):
    """Sensors clustered by temperature profile."""
    return S.kmeans_sensor_profiles(_r(spark, data_dir))


def running_concat(spark, data_dir):
    """Running list of the durations each sensor's switches carried."""
    return S.switch_duration_history(read_table(spark, data_dir, "gate_switches"))
