"""Keyed state on streams with ``transformWithStateInPandas``.

:class:`JumpAlertProcessor` keeps each sensor's previous temperature (and
time) in a ``ValueState`` and emits an alert when a reading differs from it
by more than the threshold. Rows of a micro-batch are ordered by
``(reading_ms, reading_id)`` before they are applied; across batches the
arrival order counts, as in any stream.
"""

from __future__ import annotations

import sys
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALERT_SCHEMA = "reading_id long, sensor_id string, temperature double, diff double"


class JumpAlertProcessor(StatefulProcessor):
    """Alerts on jumps; with ``idle_ms`` the state of a silent sensor expires.

    A timer stands ``idle_ms`` after each sensor's newest reading. When the watermark
    passes it, the sensor's state is removed, and its next reading starts afresh.
    """

    def __init__(self, threshold: float = 1.7, initial: float = 0.0, idle_ms: int | None = None):
        self.threshold, self.initial, self.idle_ms = threshold, initial, idle_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        schema = StructType([StructField("temperature", DoubleType()), StructField("reading_ms", LongType())])
        self.prev = handle.getValueState("prev", schema)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values(["reading_ms", "reading_id"]).dropna(subset=["temperature"])
        known = self.prev.exists()
        prev_t, prev_ms = self.prev.get() if known else (self.initial, None)
        out = []
        if len(batch):
            if known and self.idle_ms is not None:
                self.handle.deleteTimer(prev_ms + self.idle_ms)
            for rid, ms, t in zip(batch["reading_id"], batch["reading_ms"], batch["temperature"]):
                idle = self.idle_ms is not None and prev_ms is not None and ms - prev_ms > self.idle_ms
                diff = abs(float(t) - (self.initial if idle else prev_t))
                if diff > self.threshold:
                    out.append((int(rid), key[0], float(t), diff))
                prev_t, prev_ms = float(t), int(ms)
            self.prev.update((prev_t, prev_ms))
            if self.idle_ms is not None:
                self.handle.registerTimer(prev_ms + self.idle_ms)
        yield pd.DataFrame(out, columns=["reading_id", "sensor_id", "temperature", "diff"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.prev.clear()
        yield pd.DataFrame([], columns=["reading_id", "sensor_id", "temperature", "diff"])

    def close(self) -> None:
        pass


def jump_alerts_stream(readings: DataFrame, threshold: float = 1.7, initial: float = 0.0,
                       idle_ms: int | None = None, delay: str = "1 minute") -> DataFrame:
    """Streaming jump alerts per sensor with the previous reading kept in keyed state.

    With ``idle_ms`` the state of sensors silent for longer is removed; readings more
    than ``delay`` late are then left out.
    """
    rows = readings.select("reading_id", "sensor_id", "reading_ms", "temperature")
    if idle_ms is not None:
        rows = rows.withColumn("event_time", F.timestamp_millis("reading_ms")).withWatermark("event_time", delay)
    return rows.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=JumpAlertProcessor(threshold, initial, idle_ms), outputStructType=ALERT_SCHEMA,
        outputMode="Append", timeMode="None" if idle_ms is None else "EventTime")


RISING_SCHEMA = "sensor_id string, armed_ms long, fire_ms long, message string"


class RisingTimerProcessor(StatefulProcessor):
    """Event-time timers: a rise arms a timer ``duration_ms`` ahead, a fall cancels it.

    State per sensor: the previous temperature and the arming time of the
    pending timer. A timer fires when the watermark passes it, or earlier in
    a batch when a later reading of the same sensor reaches its time.
    """

    def __init__(self, duration_ms: int = 1000):
        self.duration_ms = duration_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        schema = StructType([StructField("prev", DoubleType()), StructField("armed", LongType())])
        self.state = handle.getValueState("rising", schema)

    def _message(self, sensor: str) -> str:
        return f"Temperature of sensor '{sensor}' monotonically increased for {self.duration_ms // 1000} second."

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values(["reading_ms", "reading_id"])
        prev, armed = self.state.get() if self.state.exists() else (0.0, None)
        out = []
        for ms, t in zip(batch["reading_ms"], batch["temperature"]):
            if pd.isna(t):
                continue
            ms, t = int(ms), float(t)
            if armed is not None and ms >= armed + self.duration_ms:
                out.append((key[0], armed, armed + self.duration_ms, self._message(key[0])))
                self.handle.deleteTimer(armed + self.duration_ms)
                armed = None
            if prev != 0.0:
                if t > prev and armed is None:
                    armed = ms
                    self.handle.registerTimer(armed + self.duration_ms)
                elif t < prev and armed is not None:
                    self.handle.deleteTimer(armed + self.duration_ms)
                    armed = None
            prev = t
        self.state.update((prev, armed))
        yield pd.DataFrame(out, columns=["sensor_id", "armed_ms", "fire_ms", "message"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        fire = expiredTimerInfo.getExpiryTimeInMs()
        prev, armed = self.state.get() if self.state.exists() else (0.0, None)
        out = []
        if armed is not None and armed + self.duration_ms == fire:
            out.append((key[0], armed, fire, self._message(key[0])))
            self.state.update((prev, None))
        yield pd.DataFrame(out, columns=["sensor_id", "armed_ms", "fire_ms", "message"])

    def close(self) -> None:
        pass


def rising_alerts_stream(readings: DataFrame, duration_ms: int = 1000, delay: str = "1 minute") -> DataFrame:
    """Streaming rising-temperature alerts with event-time timers (rows behind the watermark are dropped)."""
    timed = readings.select("reading_id", "sensor_id", "reading_ms", "temperature",
                            F.timestamp_millis("reading_ms").alias("event_time")).withWatermark("event_time", delay)
    return timed.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=RisingTimerProcessor(duration_ms), outputStructType=RISING_SCHEMA,
        outputMode="Append", timeMode="EventTime")


RULE_ALERT_SCHEMA = "reading_id long, sensor_id string, temperature double, diff double, threshold double"


class RuleAlertProcessor(StatefulProcessor):
    """Jump alerts whose threshold comes from a per-sensor rule log in the same stream.

    Rows are a tagged union of readings (``kind`` 1) and rules (``kind`` 0),
    applied per sensor in ``(time, kind, id)`` order, so a rule set at a
    reading's own millisecond applies to it. A 0 threshold removes the rule.
    State: previous temperature and the rule in force (its order key and threshold).
    """

    def __init__(self, initial: float = 0.0):
        self.initial = initial

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = StructType([StructField("prev", DoubleType()), StructField("rule_t", LongType()),
                             StructField("rule_id", LongType()), StructField("threshold", DoubleType())])
        self.state = handle.getValueState("rules", schema)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values(["t", "kind", "id"])
        prev, rule_t, rule_id, thr = self.state.get() if self.state.exists() else (self.initial, None, None, None)
        out = []
        for t, kind, rid, temp, threshold in zip(batch["t"], batch["kind"], batch["id"], batch["temperature"],
                                                 batch["threshold"]):
            if kind == 0:
                if rule_t is None or (int(t), int(rid)) >= (rule_t, rule_id):
                    rule_t, rule_id, thr = int(t), int(rid), float(threshold)
                continue
            if pd.isna(temp):
                continue
            diff = abs(float(temp) - prev)
            if thr is not None and thr != 0 and diff > thr:
                out.append((int(rid), key[0], float(temp), diff, thr))
            prev = float(temp)
        self.state.update((prev, rule_t, rule_id, thr))
        yield pd.DataFrame(out, columns=["reading_id", "sensor_id", "temperature", "diff", "threshold"])

    def close(self) -> None:
        pass


def rule_alerts_stream(readings: DataFrame, rules: DataFrame, initial: float = 0.0) -> DataFrame:
    """Streaming rule-based jump alerts from a tagged union of readings and rules, keyed by sensor."""
    r = readings.select("sensor_id", F.col("reading_ms").alias("t"), F.lit(1).alias("kind"),
                        F.col("reading_id").alias("id"), "temperature", F.lit(None).cast("double").alias("threshold"))
    u = rules.select("sensor_id", F.col("set_ms").alias("t"), F.lit(0).alias("kind"), F.col("rule_id").alias("id"),
                     F.lit(None).cast("double").alias("temperature"), "threshold")
    return r.unionByName(u).groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=RuleAlertProcessor(initial), outputStructType=RULE_ALERT_SCHEMA,
        outputMode="Append", timeMode="None")
