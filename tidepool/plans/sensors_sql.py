"""Reference SQL (DuckDB dialect) for the sensor jobs, written directly from the rules
(full per-sensor windows, no chunking); used by the tests."""

_V = "(SELECT * FROM sensor_readings WHERE temperature IS NOT NULL)"
_W = "WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_ms, reading_id)"


def _ts(ms: str) -> str:
    return f"make_timestamp(({ms}) * 1000)"


CELSIUS_READINGS_SQL = """
SELECT reading_id, sensor_id, reading_ms, (temperature - 32) * (5.0 / 9.0) AS celsius FROM sensor_readings"""

AVERAGE_TEMPERATURE_SQL = f"""
SELECT sensor_id, {_ts('(reading_ms // 1000 + 1) * 1000')} AS window_end, avg((temperature - 32) * (5.0 / 9.0))
       AS avg_celsius
FROM {_V} GROUP BY sensor_id, reading_ms // 1000"""

JUMP_ALERTS_SQL = f"""
SELECT reading_id, sensor_id, temperature, diff FROM (
  SELECT *, abs(temperature - COALESCE(lag(temperature) OVER w, 0.0)) AS diff FROM {_V} {_W})
WHERE diff > 1.7"""

JUMP_ALERTS_IDLE_SQL = f"""
SELECT reading_id, sensor_id, temperature, diff FROM (
  SELECT *, abs(temperature - CASE WHEN reading_ms - lag(reading_ms) OVER w > 3600000 THEN 0.0
                                   ELSE COALESCE(lag(temperature) OVER w, 0.0) END) AS diff
  FROM {_V} {_W})
WHERE diff > 1.5"""

_ASOF = """
SELECT r.reading_id, r.sensor_id, r.reading_ms,
       (SELECT rule_id FROM threshold_rules t WHERE t.sensor_id = r.sensor_id AND t.set_ms <= r.reading_ms
        ORDER BY set_ms DESC, rule_id DESC LIMIT 1) AS rule_id
FROM sensor_readings r"""

READING_RULE_ASOF_SQL = f"""
SELECT a.reading_id, a.sensor_id, a.reading_ms, a.rule_id, t.threshold
FROM ({_ASOF}) a LEFT JOIN threshold_rules t ON a.rule_id = t.rule_id"""

RULE_ALERTS_SQL = f"""
WITH prev AS (
  SELECT *, abs(temperature - COALESCE(lag(temperature) OVER w, 0.0)) AS diff FROM {_V} {_W}),
rules AS ({READING_RULE_ASOF_SQL})
SELECT p.reading_id, p.sensor_id, p.temperature, p.diff, r.threshold
FROM prev p JOIN rules r ON p.reading_id = r.reading_id
WHERE r.threshold IS NOT NULL AND r.threshold <> 0 AND p.diff > r.threshold"""

GATED_READINGS_SQL = """
SELECT reading_id, sensor_id, reading_ms, temperature FROM sensor_readings r
WHERE EXISTS (SELECT 1 FROM gate_switches g WHERE g.sensor_id = r.sensor_id AND g.switch_ms <= r.reading_ms
              AND r.reading_ms < g.switch_ms + g.duration_ms)"""

FIRE_ALERTS_SQL = f"""
SELECT reading_id, sensor_id, reading_ms, temperature, 'Risk of fire!' AS message FROM {_V} r
WHERE temperature > 100 AND COALESCE((SELECT level FROM smoke_signals s WHERE s.signal_ms <= r.reading_ms
                                      ORDER BY signal_ms DESC, signal_id DESC LIMIT 1), 'Low') = 'High'"""

FREEZING_ALARMS_SQL = f"""
SELECT reading_id, sensor_id, 'Freezing Alarm for ' || sensor_id AS message FROM {_V} WHERE temperature < 32"""

EXCEEDANCE_COUNTS_SQL = """
SELECT reading_id, sensor_id, shard,
       count(*) OVER (PARTITION BY sensor_id ORDER BY reading_ms, reading_id) AS key_count,
       count(*) OVER (PARTITION BY shard ORDER BY reading_ms, reading_id) AS shard_count
FROM (SELECT *, CAST(reading_id % 4 AS INTEGER) AS shard FROM sensor_readings WHERE temperature > 10.0)"""

LATEST_WINDOW_MAX_SQL = f"""
SELECT sensor_id, {_ts('(max(wi) + 1) * 10000')} AS window_end, arg_max(mx, wi) AS max_temperature FROM (
  SELECT sensor_id, reading_ms // 10000 AS wi, max(temperature) AS mx FROM {_V} GROUP BY ALL)
GROUP BY sensor_id"""

SENSOR_ROOM_LOOKUP_SQL = """
SELECT r.reading_id, r.sensor_id, r.reading_ms, COALESCE(s.room, 'UNKNOWN ROOM') AS room
FROM sensor_readings r LEFT JOIN sensor_sites s ON r.sensor_id = s.sensor_id"""

_WM = """(SELECT *, max(reading_ms) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000
           AS wm FROM sensor_readings)"""

LATE_READINGS_SQL = f"""
SELECT reading_id, sensor_id, reading_ms, wm AS watermark_ms FROM {_WM} WHERE reading_ms < wm"""

LATENESS_AUDIT_SQL = f"""
SELECT reading_id, wm AS watermark_ms, COALESCE(reading_ms < wm, false) AS is_late,
       CASE WHEN reading_ms < wm THEN wm - reading_ms END AS lateness_ms FROM {_WM}"""

WINDOW_LATE_OUTPUT_SQL = f"""
SELECT sensor_id, {_ts('(reading_ms // 10000) * 10000')} AS window_start, count(*) AS n FROM {_WM}
WHERE NOT COALESCE((reading_ms // 10000) * 10000 + 9999 <= wm, false)
GROUP BY sensor_id, reading_ms // 10000"""

WINDOW_STATS_SQL = f"""
SELECT sensor_id, {_ts('(reading_ms // 5000 + 1) * 5000')} AS window_end, count(*) AS n,
       sum(temperature) AS sum_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature
FROM {_V} GROUP BY sensor_id, reading_ms // 5000"""

WINDOW_SPAN_SQL = f"""
SELECT sensor_id, {_ts('(reading_ms // 3000) * 3000')} AS window_start,
       {_ts('(reading_ms // 3000 + 1) * 3000')} AS window_end, count(*) AS n, min(reading_ms) AS first_ms,
       max(reading_ms) AS last_ms
FROM sensor_readings GROUP BY sensor_id, reading_ms // 3000"""

WINDOW_EXTREME_READING_SQL = f"""
SELECT sensor_id, window_end, reading_id, reading_ms, temperature FROM (
  SELECT *, {_ts('(reading_ms // 5000 + 1) * 5000')} AS window_end,
         row_number() OVER (PARTITION BY sensor_id, reading_ms // 5000 ORDER BY temperature DESC, reading_id DESC) AS rn
  FROM {_V})
WHERE rn = 1"""

READING_SESSIONS_SQL = """
SELECT sensor_id, min(reading_ms) AS session_start, max(reading_ms) + 5000 AS session_end, count(*) AS n,
       sum(temperature) AS temperature_sum
FROM (SELECT *, sum(brk) OVER (PARTITION BY sensor_id ORDER BY reading_ms, reading_id) AS sess FROM (
        SELECT *, CASE WHEN reading_ms - lag(reading_ms) OVER (PARTITION BY sensor_id ORDER BY reading_ms, reading_id)
                           <= 5000 THEN 0 ELSE 1 END AS brk FROM sensor_readings))
GROUP BY sensor_id, sess"""

GLOBAL_WINDOW_AVERAGE_SQL = f"""
SELECT {_ts('(reading_ms // 1000) * 1000')} AS window_start, {_ts('(reading_ms // 1000 + 1) * 1000')} AS window_end,
       count(*) AS n, avg(temperature) AS avg_temperature
FROM {_V} GROUP BY reading_ms // 1000"""

RUNNING_HOTTEST_READING_SQL = f"""
SELECT reading_id, sensor_id, hot[3] AS hottest_reading_id, hot[1] AS hottest_temperature FROM (
  SELECT *, max([temperature, reading_ms, reading_id]) OVER (PARTITION BY sensor_id ORDER BY reading_ms, reading_id
                                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hot
  FROM {_V})"""

HOTTEST_READING_PER_SENSOR_SQL = f"""
SELECT sensor_id, arg_max(reading_id, (temperature, reading_ms, reading_id)) AS reading_id,
       arg_max(reading_ms, (temperature, reading_ms, reading_id)) AS reading_ms, max(temperature) AS temperature
FROM {_V} GROUP BY sensor_id"""

READINGS_SUMMARY_SQL = """
SELECT count(*) AS n_rows, count(temperature) AS n_values, count(DISTINCT sensor_id) AS sensors,
       sum(temperature) AS sum_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature
FROM sensor_readings"""

AVERAGE_EVERY_THREE_SQL = f"""
SELECT sensor_id, blk AS block_no, arg_max(reading_id, rn) AS last_reading_id, avg(temperature) AS avg_temperature
FROM (SELECT *, (rn - 1) // 3 + 1 AS blk FROM (SELECT *, row_number() OVER w AS rn FROM {_V} {_W}))
GROUP BY sensor_id, blk HAVING count(*) = 3"""

SLIDING_COUNT_WINDOW_SQL = f"""
SELECT sensor_id, rn AS row_no, CAST(least(rn, 5) AS INTEGER) AS n_rows, s AS sum_temperature FROM (
  SELECT sensor_id, row_number() OVER w AS rn,
         sum(temperature) OVER (PARTITION BY sensor_id ORDER BY reading_ms, reading_id
                                ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s
  FROM {_V} {_W})
WHERE rn % 2 = 0"""

RUNNING_CONCAT_SQL = """
SELECT switch_id, sensor_id,
       'Contains:' || string_agg(CAST(duration_ms AS VARCHAR), ' and ') OVER (
           PARTITION BY sensor_id ORDER BY switch_ms, switch_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS text
FROM gate_switches"""
