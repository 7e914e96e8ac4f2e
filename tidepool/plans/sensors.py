"""Temperature sensor analytics: conversions, windows, alerts, gates, late data and profiles.

Readings carry ``reading_ms`` (event time, epoch ms) and ``reading_id``
(arrival order). Per-sensor order is ``(reading_ms, reading_id)``. Ordered
per-sensor work is split into time chunks that hold about as many rows each, so
a sensor that sends a large share of all readings is not processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.units import fahrenheit_to_celsius
from tidepool.operators import analytic as A
from tidepool.operators.graph import follow_links
from tidepool.operators.joins import asof_join, broadcast_lookup
from tidepool.operators.keys import join_null_safe
from tidepool.operators.lateness import audit_lateness, window_with_late_output, window_with_updates
from tidepool.operators.windows import sessions

SMOKE_BUCKET_MS = 3_600_000
ORDER = ["reading_ms", "reading_id"]
KEY = ["sensor_id"]


def _chunk(rows: DataFrame, col: str = "reading_ms"):
    return A.time_chunk(rows, F.col(col))


def _valued(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("temperature").isNotNull())


def _ts(col: str = "reading_ms"):
    return F.timestamp_millis(F.col(col))


def celsius_readings(readings: DataFrame) -> DataFrame:
    return readings.select("reading_id", "sensor_id", "reading_ms",
                           fahrenheit_to_celsius(F.col("temperature")).alias("celsius"))


def average_temperature(readings: DataFrame, size: str = "1 second") -> DataFrame:
    """Mean Celsius per sensor and tumbling window, stamped with the window end."""
    out = _valued(readings).groupBy("sensor_id", F.window(_ts(), size).alias("w")).agg(
        F.avg(fahrenheit_to_celsius(F.col("temperature"))).alias("avg_celsius"))
    return out.select("sensor_id", F.col("w.end").alias("window_end"), "avg_celsius")


def jump_alerts(readings: DataFrame, threshold: float = 1.7, initial: float = 0.0,
                idle_ms: int | None = None) -> DataFrame:
    """Readings that differ from the sensor's previous reading by more than ``threshold``.

    The previous value starts at ``initial``; with ``idle_ms`` it is also reset
    to ``initial`` after a gap longer than ``idle_ms``.
    """
    rows = _valued(readings).select("reading_id", "sensor_id", "reading_ms", "temperature")
    shifted = A.shift(rows, KEY, ORDER, ["temperature", "reading_ms"], -1, chunk=_chunk(readings))
    prev = F.coalesce(F.col("prev_temperature"), F.lit(initial))
    if idle_ms is not None:
        prev = F.when(F.col("reading_ms") - F.col("prev_reading_ms") > idle_ms, F.lit(initial)).otherwise(prev)
    diff = F.abs(F.col("temperature") - prev)
    return shifted.select("reading_id", "sensor_id", "temperature", diff.alias("diff")) \
        .where(F.col("diff") > threshold)


def reading_rule_asof(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Each reading with the sensor's rule in force at its time (a rule set at the same ms applies)."""
    facts = readings.select("reading_id", "sensor_id", "reading_ms")
    return asof_join(facts, rules, KEY, "reading_ms", "set_ms", ["set_ms", "rule_id"], ["rule_id", "threshold"],
                     chunk_width=A.chunk_width(readings, F.col("reading_ms")))


def rule_alerts(readings: DataFrame, rules: DataFrame, initial: float = 0.0) -> DataFrame:
    """Jump alerts with per-sensor thresholds from a rule log; a 0 threshold removes the rule."""
    rows = _valued(readings).select("reading_id", "sensor_id", "reading_ms", "temperature")
    shifted = A.shift(rows, KEY, ORDER, ["temperature"], -1, chunk=_chunk(readings))
    with_rule = asof_join(shifted, rules, KEY, "reading_ms", "set_ms", ["set_ms", "rule_id"], ["threshold"],
                          chunk_width=A.chunk_width(readings, F.col("reading_ms")))
    diff = F.abs(F.col("temperature") - F.coalesce(F.col("prev_temperature"), F.lit(initial)))
    return with_rule.select("reading_id", "sensor_id", "temperature", diff.alias("diff"), "threshold") \
        .where(F.col("threshold").isNotNull() & (F.col("threshold") != 0) & (F.col("diff") > F.col("threshold")))


def rising_alerts(readings: DataFrame, duration_ms: int = 1000) -> DataFrame:
    """Timers armed by a rise and cancelled by a fall; one row per firing.

    A rise arms a timer unless one is armed; it fires after ``duration_ms`` unless a fall comes
    first. The first reading and those after a temperature of 0 neither arm nor cancel. A fall
    always leaves the timer unarmed, so each climb between two falls stands for itself: its first
    rise arms, and each firing is linked to the first rise from then on, which arms again.
    """
    rows = _valued(readings).select(*KEY, *ORDER, "temperature")
    chunk = _chunk(rows)
    moves = A.shift(rows, KEY, ORDER, ["temperature"], chunk=chunk).where("prev_temperature != 0 AND temperature != prev_temperature")
    moves = A.running(moves.withColumn("fall", F.expr("int(temperature < prev_temperature)")), KEY, ORDER, {"climb": ("sum", "fall")},
                      chunk=chunk).select(*KEY, "climb", "reading_ms", "fall").checkpoint()
    climb = [*KEY, "climb"]
    rises = moves.where("fall = 0").select(*climb, F.col("reading_ms").alias("armed_ms")).distinct()
    ends = moves.where("fall = 1").select(*KEY, (F.col("climb") - 1).alias("climb"), F.col("reading_ms").alias("end_ms"))

    # Backwards in time, the least rise seen so far is the next one; a rise at the time of a firing counts.
    firings = rises.select("*", (F.col("armed_ms") + duration_ms).alias("at_ms"), F.lit(None).cast("bigint").alias("rise_ms"))
    both = rises.select("*", F.col("armed_ms").alias("at_ms"), F.col("armed_ms").alias("rise_ms")).unionByName(firings)
    seen = A.running(both, climb, [-F.col("at_ms"), F.isnull("rise_ms")], {"next_ms": ("min", "rise_ms")},
                     chunk=A.time_chunk(both, -F.col("at_ms")))
    links = seen.where("rise_ms IS NULL AND next_ms IS NOT NULL")
    first = rises.groupBy(*climb).agg(F.min("armed_ms").alias("armed_ms"))
    armed = join_null_safe(follow_links(first, links, climb, "armed_ms", "next_ms"), ends, climb, "left")
    fire = F.col("armed_ms") + duration_ms
    message = F.concat(F.lit("Temperature of sensor '"), "sensor_id", F.lit(f"' monotonically increased for {duration_ms // 1000} second."))
    return armed.where(F.isnull("end_ms") | (F.col("end_ms") >= fire)).select("sensor_id", "armed_ms", fire.alias("fire_ms"), message.alias("message"))


def gated_readings(readings: DataFrame, switches: DataFrame) -> DataFrame:
    """Readings that arrive while one of the sensor's switches is open (the latest deadline counts)."""
    r = readings.select("reading_id", "sensor_id", "reading_ms", "temperature", F.lit(1).alias("_kind"),
                        F.col("reading_ms").alias("_t"), F.lit(None).cast("bigint").alias("_until"))
    s = switches.select(F.col("switch_id").alias("reading_id"), "sensor_id", F.lit(None).cast("bigint"),
                        F.lit(None).cast("double"), F.lit(0).alias("_kind"), F.col("switch_ms").alias("_t"),
                        (F.col("switch_ms") + F.col("duration_ms")).alias("_until")).toDF(*r.columns)
    both = r.unionByName(s)
    out = A.running(both, KEY, ["_t", "_kind", "reading_id"], {"_open": ("max", "_until")},
                    chunk=_chunk(both, "_t"))
    return out.where((F.col("_kind") == 1) & (F.col("_open") > F.col("reading_ms"))) \
        .select("reading_id", "sensor_id", "reading_ms", "temperature")


def smoke_intervals(signals: DataFrame) -> DataFrame:
    """Validity intervals ``[from_ms, to_ms)`` of each smoke level (the newest signal wins)."""
    nxt = A.shift(signals.select("signal_id", "signal_ms", "level"), [], ["signal_ms", "signal_id"],
                  ["signal_ms"], +1, chunk=_chunk(signals, "signal_ms"))
    return nxt.select(F.col("signal_ms").alias("from_ms"), F.col("next_signal_ms").alias("to_ms"), "level")


def fire_alerts(readings: DataFrame, signals: DataFrame, limit: float = 100.0, bucket_ms: int = SMOKE_BUCKET_MS) -> DataFrame:
    """Hot readings while the global smoke level is High (Low before the first signal).

    High intervals are cut into hour buckets and equi-joined on the bucket, so
    the range condition never needs a nested-loop join.
    """
    high = smoke_intervals(signals).where(F.col("level") == "High")
    end = F.coalesce(F.col("to_ms"), F.lit(9_223_372_036_854_775_000 // bucket_ms * bucket_ms))
    last_bucket = F.when(F.col("to_ms").isNull(), F.lit(None)).otherwise(F.floor((end - 1) / bucket_ms))
    high = high.where(F.col("to_ms").isNull() | (F.col("to_ms") > F.col("from_ms")))
    hot = _valued(readings).where(F.col("temperature") > limit).select(
        "reading_id", "sensor_id", "reading_ms", "temperature", F.floor(F.col("reading_ms") / bucket_ms).alias("_b"))
    bounded = high.where(F.col("to_ms").isNotNull()).select(
        "from_ms", "to_ms", F.explode(F.sequence(F.floor(F.col("from_ms") / bucket_ms), last_bucket)).alias("_b"))
    joined = hot.join(bounded, "_b").where((F.col("reading_ms") >= F.col("from_ms")) &
                                           (F.col("reading_ms") < F.col("to_ms")))
    open_high = high.where(F.col("to_ms").isNull()).select("from_ms")
    tail = hot.join(F.broadcast(open_high), hot["reading_ms"] >= open_high["from_ms"])
    cols = ["reading_id", "sensor_id", "reading_ms", "temperature"]
    out = joined.select(*cols).unionByName(tail.select(*cols))
    return out.select(*cols, F.lit("Risk of fire!").alias("message"))


def freezing_alarms(readings: DataFrame, limit: float = 32.0) -> tuple[DataFrame, DataFrame]:
    """(main output: every reading unchanged, side output: freezing alarms)."""
    side = _valued(readings).where(F.col("temperature") < limit).select(
        "reading_id", "sensor_id", F.concat(F.lit("Freezing Alarm for "), F.col("sensor_id")).alias("message"))
    return readings, side


def exceedance_counts(readings: DataFrame, threshold: float = 10.0, shards: int = 4) -> DataFrame:
    """Running counts of readings above ``threshold`` per sensor and per shard (reading_id mod shards)."""
    rows = _valued(readings).where(F.col("temperature") > threshold).select(
        "reading_id", "sensor_id", "reading_ms", (F.col("reading_id") % shards).cast("int").alias("shard"))
    chunk = _chunk(readings)
    by_key = A.row_numbers(rows, KEY, ORDER, "key_count", chunk=chunk)
    by_shard = A.row_numbers(by_key, ["shard"], ORDER, "shard_count", chunk=chunk)
    return by_shard.select("reading_id", "sensor_id", "shard", "key_count", "shard_count")


def latest_window_max(readings: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Each sensor's most recent window maximum.

    The greatest pair of window and temperature is the answer, so one row per sensor
    is all that a task, a shuffle or a stream's state holds.
    """
    end = F.timestamp_millis((F.floor(F.col("reading_ms") / size_ms) + 1) * size_ms)
    latest = _valued(readings).groupBy("sensor_id").agg(F.max(F.struct(end.alias("window_end"), "temperature")).alias("latest"))
    return latest.select("sensor_id", "latest.window_end", F.col("latest.temperature").alias("max_temperature"))


def sensor_room_lookup(readings: DataFrame, sites: DataFrame, unknown: str = "UNKNOWN ROOM") -> DataFrame:
    """Readings enriched with the sensor's room; unlisted sensors get ``unknown``."""
    dim = sites.select("sensor_id", F.col("room").alias("_room"))
    joined = broadcast_lookup(readings.select("reading_id", "sensor_id", "reading_ms"), dim, "sensor_id")
    return joined.select("reading_id", "sensor_id", "reading_ms",
                         F.coalesce(F.col("_room"), F.lit(unknown)).alias("room"))


def late_readings(readings: DataFrame, delay_ms: int = 5000) -> DataFrame:
    """Readings whose time is below the watermark they met on arrival (arrival = reading_id)."""
    audited = audit_lateness(readings.select("reading_id", "sensor_id", "reading_ms"), "reading_ms", "reading_id",
                             delay_ms)
    return audited.where("is_late").select("reading_id", "sensor_id", "reading_ms",
                                           F.col("watermark").alias("watermark_ms"))


def lateness_audit(readings: DataFrame, delay_ms: int = 5000) -> DataFrame:
    audited = audit_lateness(readings.select("reading_id", "reading_ms"), "reading_ms", "reading_id", delay_ms)
    return audited.select("reading_id", F.col("watermark").alias("watermark_ms"), "is_late",
                          F.when(F.col("is_late"), F.col("watermark") - F.col("reading_ms")).alias("lateness_ms"))


def window_late_output(readings: DataFrame, size_ms: int = 10_000, delay_ms: int = 5000) -> tuple[DataFrame, DataFrame]:
    """(counts per sensor and window, diverted rows whose window had closed on arrival)."""
    return window_with_late_output(readings.select("reading_id", "sensor_id", "reading_ms"), KEY, "reading_ms",
                                   "reading_id", size_ms, delay_ms)


def window_updates(readings: DataFrame, size_ms: int = 10_000, delay_ms: int = 5000,
                   lateness_ms: int = 5000) -> DataFrame:
    return window_with_updates(readings.select("reading_id", "sensor_id", "reading_ms"), KEY, "reading_ms",
                               "reading_id", size_ms, delay_ms, lateness_ms)


def early_results(readings: DataFrame, size_ms: int = 30_000, every_ms: int = 1000, delay_ms: int = 5000) -> DataFrame:
    """Per sensor and window: a partial count whenever the watermark enters a new second, then the final one.

    Readings count in order of arrival (``reading_id``). The watermark is the greatest time
    so far less ``delay_ms``; from a window's first reading on, each ``every_ms`` that it
    passes gives a row with the readings arrived by then, and a jump over several gives one.
    Readings of windows that have closed on their arrival are left out. ``eval_time`` is
    the watermark's time, at the window end for the final row (``is_final``).
    """
    met = audit_lateness(readings.select("reading_id", "sensor_id", "reading_ms"), "reading_ms", "reading_id", delay_ms)
    # The first reading of all meets no watermark and sets the first one.
    met = met.withColumn("watermark", F.coalesce("watermark", F.col("reading_ms") - delay_ms))
    end = ((F.floor(F.col("reading_ms") / size_ms) + 1) * size_ms).cast("bigint")
    tick = ((F.floor(F.col("watermark") / every_ms) + 1) * every_ms).cast("bigint")
    rows = met.select("sensor_id", end.alias("_end"), tick.alias("_tick"), "watermark")
    per_tick = rows.where(F.col("watermark") < F.col("_end") - 1).groupBy("sensor_id", "_end", "_tick").agg(F.count("*").alias("_c"))
    first = per_tick.groupBy("sensor_id", "_end").agg(F.min("_tick").alias("_first"))
    grid = first.select("sensor_id", "_end", F.explode(F.sequence("_first", "_end", F.lit(every_ms).cast("bigint"))).alias("_tick"))
    reached = rows.select("_tick").distinct().withColumn("_reached", F.lit(True))
    grid = grid.join(reached, "_tick", "left").where("_reached or _tick = _end")
    filled = grid.join(per_tick, ["sensor_id", "_end", "_tick"], "left")
    run = Window.partitionBy("sensor_id", "_end").orderBy("_tick").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("sensor_id", F.timestamp_millis("_end").alias("window_end"), F.timestamp_millis("_tick").alias("eval_time"),
                         F.sum(F.coalesce("_c", F.lit(0))).over(run).cast("bigint").alias("reading_count"),
                         (F.col("_tick") == F.col("_end")).alias("is_final"))


def window_stats(readings: DataFrame, size: str = "5 seconds") -> DataFrame:
    out = _valued(readings).groupBy("sensor_id", F.window(_ts(), size).end.alias("window_end")).agg(
        F.count("*").alias("n"), F.sum("temperature").alias("sum_temperature"),
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"))
    return out


def window_span(readings: DataFrame, size: str = "3 seconds") -> DataFrame:
    out = readings.groupBy("sensor_id", F.window(_ts(), size).alias("w")).agg(
        F.count("*").alias("n"), F.min("reading_ms").alias("first_ms"), F.max("reading_ms").alias("last_ms"))
    return out.select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "n", "first_ms", "last_ms")


def window_extreme_reading(readings: DataFrame, size: str = "5 seconds") -> DataFrame:
    """The hottest reading per sensor and window; the newer arrival wins ties."""
    out = _valued(readings).groupBy("sensor_id", F.window(_ts(), size).end.alias("window_end")).agg(
        F.max(F.struct("temperature", "reading_id", "reading_ms")).alias("top"))
    return out.select("sensor_id", "window_end", "top.reading_id", "top.reading_ms", "top.temperature")


def reading_sessions(readings: DataFrame, gap_ms: int = 5000) -> DataFrame:
    """Sessions of readings at most ``gap_ms`` apart, with count and temperature sum."""
    rows = readings.select("sensor_id", "reading_ms", "temperature")
    out = sessions(rows, KEY, "reading_ms", gap_ms, {"n": ("count", "reading_ms"), "temperature_sum": ("sum", "temperature")},
                   _chunk(rows))
    return out.select("sensor_id", F.col("first_time").alias("session_start"), (F.col("last_time") + gap_ms).alias("session_end"),
                      "n", "temperature_sum")


def global_window_average(readings: DataFrame, size: str = "1 second") -> DataFrame:
    """Average over all sensors per window; the unkeyed aggregate is still combined map-side."""
    out = _valued(readings).groupBy(F.window(_ts(), size).alias("w")).agg(
        F.count("*").alias("n"), F.avg("temperature").alias("avg_temperature"))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n",
                      "avg_temperature")


def running_hottest_reading(readings: DataFrame) -> DataFrame:
    """For each reading, the sensor's hottest reading so far (newer wins ties)."""
    rows = _valued(readings).select("reading_id", "sensor_id", "reading_ms", "temperature",
                                    F.struct("temperature", "reading_ms", "reading_id").alias("_k"))
    out = A.running(rows, KEY, ORDER, {"_top": ("max", "_k")}, chunk=_chunk(readings))
    return out.select("reading_id", "sensor_id", F.col("_top.reading_id").alias("hottest_reading_id"),
                      F.col("_top.temperature").alias("hottest_temperature"))


def hottest_reading_per_sensor(readings: DataFrame) -> DataFrame:
    out = _valued(readings).groupBy("sensor_id").agg(
        F.max(F.struct("temperature", "reading_ms", "reading_id")).alias("t"))
    return out.select("sensor_id", "t.reading_id", "t.reading_ms", "t.temperature")


def readings_summary(readings: DataFrame) -> DataFrame:
    return readings.agg(
        F.count("*").alias("n_rows"), F.count("temperature").alias("n_values"),
        F.countDistinct("sensor_id").alias("sensors"), F.sum("temperature").alias("sum_temperature"),
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"))


def average_every(readings: DataFrame, n: int = 3) -> DataFrame:
    """Mean of each complete block of ``n`` consecutive readings per sensor."""
    rows = _valued(readings).select("reading_id", "sensor_id", "reading_ms", "temperature")
    out = A.count_window(rows, KEY, ORDER, n,
                         [F.max_by("reading_id", F.struct(*ORDER)).alias("last_reading_id"),
                          F.avg("temperature").alias("avg_temperature")], chunk=_chunk(readings))
    return out.select("sensor_id", "block_no", "last_reading_id", "avg_temperature")


def sliding_sums(readings: DataFrame, n: int = 5, slide: int = 2) -> DataFrame:
    rows = _valued(readings).select("sensor_id", "reading_ms", "reading_id", "temperature")
    return A.sliding_count_window(rows, KEY, ORDER, n, slide, "temperature", chunk=_chunk(readings))


def sensor_profiles(readings: DataFrame) -> DataFrame:
    """Per sensor temperature behaviour: mean, spread, range and reading count."""
    return _valued(readings).groupBy("sensor_id").agg(
        F.avg("temperature").alias("mean_t"), F.coalesce(F.stddev_samp("temperature"), F.lit(0.0)).alias("std_t"),
        F.min("temperature").alias("min_t"), F.max("temperature").alias("max_t"), F.count("*").alias("n"))


def kmeans_sensor_profiles(readings: DataFrame, k: int = 4, max_iter: int = 20, tol: float = 1e-4,
                           seed: int = 7) -> DataFrame:
    """Cluster sensors by their temperature profile with k-means, refined until the centres
    move less than ``tol`` or ``max_iter`` steps ran. Only the ``k`` centres reach the driver."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    prof = sensor_profiles(readings)
    features = ["mean_t", "std_t", "min_t", "max_t"]
    vec = VectorAssembler(inputCols=features, outputCol="_raw").transform(prof)
    scaled = StandardScaler(inputCol="_raw", outputCol="_f", withMean=True, withStd=True).fit(vec).transform(vec)
    n_sensors = prof.limit(k).count()
    model = KMeans(k=max(1, min(k, n_sensors)), maxIter=max_iter, tol=tol, seed=seed, featuresCol="_f",
                   predictionCol="cluster").fit(scaled)
    out = model.transform(scaled)
    return out.select("sensor_id", F.col("cluster").cast("int").alias("cluster"), *features, "n")


def switch_duration_history(switches: DataFrame) -> DataFrame:
    """For each switch, 'Contains:' and every duration the sensor has received so far, joined by ' and '."""
    out = A.running_concat(switches, KEY, ["switch_ms", "switch_id"], "duration_ms", prefix="Contains:",
                           sep=" and ")
    return out.select("switch_id", "sensor_id", "text")
