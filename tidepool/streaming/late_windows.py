"""Windows on streams that speak before and after their end.

Spark drops rows behind the declared watermark. These windows still need rows whose own
time has passed, so a longer delay is declared, and the processors add the difference to
get the watermark they act on. A batch's rows meet the watermark of the batches before it.
"""

from __future__ import annotations

import sys
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class WindowProcessor(StatefulProcessor):
    """One key and window end each; ``slack_ms`` lies between Spark's watermark and the one meant."""

    state_schema = "n bigint"
    columns: list[str] = []

    def __init__(self, size_ms: int, slack_ms: int):
        self.size_ms, self.slack_ms = size_ms, slack_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("window", self.state_schema)

    def watermark(self, timer_values) -> int | None:
        declared = timer_values.getCurrentWatermarkInMs()
        return declared + self.slack_ms if declared > 0 else None

    def wake_at(self, ms: int) -> None:
        self.handle.registerTimer(ms - self.slack_ms)

    def rows(self, key, out: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame([(key[0], *row) for row in out], columns=["sensor_id", *self.columns])

    def close(self) -> None:
        pass


class UpdatingCounts(WindowProcessor):
    """A count when the watermark reaches the window's last millisecond, and one for each late row after it."""

    state_schema = "n bigint, emitted int"
    columns = ["window_start", "emit_no", "kind", "n"]

    def __init__(self, size_ms: int, slack_ms: int, lateness_ms: int):
        super().__init__(size_ms, slack_ms)
        self.lateness_ms = lateness_ms

    def _row(self, end: int, emitted: int, n: int) -> tuple:
        return pd.Timestamp(end - self.size_ms, unit="ms"), emitted, "first" if emitted == 1 else "update", n

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        end, new, out = int(key[1]), sum(map(len, rows)), []
        last, now = end - 1, self.watermark(timerValues)
        if now is None or now < last + self.lateness_ms:
            known = self.state.exists()
            n, emitted = self.state.get() if known else (0, 0)
            if not known:
                self.wake_at(last)
                self.wake_at(last + self.lateness_ms)
            if now is None or now < last:
                n += new
            else:
                # The timer of a window that closed just now runs after this batch's rows.
                if n and not emitted:
                    emitted = 1
                    out.append(self._row(end, emitted, n))
                for _ in range(new):
                    n, emitted = n + 1, emitted + 1
                    out.append(self._row(end, emitted, n))
            self.state.update((n, emitted))
        yield self.rows(key, out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        end, out = int(key[1]), []
        if self.state.exists():
            n, emitted = self.state.get()
            if not emitted:
                emitted = 1
                out.append(self._row(end, emitted, n))
                self.state.update((n, emitted))
            if self.watermark(timerValues) >= end - 1 + self.lateness_ms:
                self.state.clear()
        yield self.rows(key, out)


class EarlyCounts(WindowProcessor):
    """A partial count whenever the watermark enters a new ``every_ms``, through timers that renew themselves."""

    state_schema = "n bigint, next bigint"
    columns = ["window_end", "eval_time", "reading_count", "is_final"]

    def __init__(self, size_ms: int, slack_ms: int, every_ms: int, delay_ms: int):
        super().__init__(size_ms, slack_ms)
        self.every_ms, self.delay_ms = every_ms, delay_ms

    def _row(self, end: int, at: int, n: int) -> tuple:
        return pd.Timestamp(end, unit="ms"), pd.Timestamp(at, unit="ms"), n, at == end

    def _after(self, ms: int) -> int:
        return (ms // self.every_ms + 1) * self.every_ms

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        end, times, out = int(key[1]), pd.concat(list(rows))["reading_ms"], []
        now = self.watermark(timerValues)
        if now is None:
            now = int(times.max()) - self.delay_ms
        if now < end - 1:
            n, coming = self.state.get() if self.state.exists() else (0, None)
            if coming is None:
                self.wake_at(end)
            elif coming <= now:
                # This timer is due before the batch's rows, but would run after them.
                self.handle.deleteTimer(coming - self.slack_ms)
                out.append(self._row(end, coming, n))
            if coming is None or coming <= now:
                coming = self._after(now)
                self.wake_at(coming)
            self.state.update((n + len(times), coming))
        yield self.rows(key, out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        end, at, out = int(key[1]), expiredTimerInfo.getExpiryTimeInMs() + self.slack_ms, []
        if self.state.exists():
            n, _ = self.state.get()
            out.append(self._row(end, at, n))
            coming = self._after(self.watermark(timerValues))
            if at == end:
                self.state.clear()
            elif coming < end:
                self.wake_at(coming)
                self.state.update((n, coming))
        yield self.rows(key, out)


def _run(readings: DataFrame, processor: WindowProcessor, delay_ms: int, schema: str) -> DataFrame:
    end = ((F.floor(F.col("reading_ms") / processor.size_ms) + 1) * processor.size_ms).cast("bigint")
    timed = readings.select("sensor_id", end.alias("end_ms"), "reading_ms", F.timestamp_millis("reading_ms").alias("event_time"))
    timed = timed.withWatermark("event_time", f"{delay_ms + processor.slack_ms} milliseconds")
    return timed.groupBy("sensor_id", "end_ms").transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=schema, outputMode="Append", timeMode="EventTime")


def window_updates_stream(readings: DataFrame, size_ms: int = 10_000, delay_ms: int = 5000, lateness_ms: int = 5000) -> DataFrame:
    """Counts per sensor and window as in ``plans.sensors.window_updates``, first and updated, as they arise."""
    return _run(readings, UpdatingCounts(size_ms, size_ms + lateness_ms, lateness_ms), delay_ms,
                "sensor_id string, window_start timestamp, emit_no int, kind string, n bigint")


def early_results_stream(readings: DataFrame, size_ms: int = 30_000, every_ms: int = 1000, delay_ms: int = 5000) -> DataFrame:
    """Partial and final counts per sensor and window as in ``plans.sensors.early_results``, as they arise."""
    return _run(readings, EarlyCounts(size_ms, size_ms, every_ms, delay_ms), delay_ms,
                "sensor_id string, window_end timestamp, eval_time timestamp, reading_count bigint, is_final boolean")
