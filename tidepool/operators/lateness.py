"""Watermarks and late data, computed in batch over a log in arrival order.

A stream's watermark is the largest event time seen so far minus a delay.
Replaying a log in arrival order (``seq``) gives each row the watermark it
met on arrival, so late rows can be audited, diverted or counted exactly as
a stream with a per-row watermark would. The global running maximum is split
into ``seq`` chunks so it does not run in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.analytic import running


def audit_lateness(df: DataFrame, ts: str, seq: str, delay: int, policy: str = "bounded",
                   marker: str | None = None, arrival: str | None = None, chunk_rows: int = 1 << 16) -> DataFrame:
    """Add ``watermark`` (the watermark a row met on arrival) and ``is_late``.

    Policies: ``bounded`` (max event time of earlier rows minus ``delay``),
    ``punctuated`` (only rows where ``marker`` is true advance it) and
    ``clock`` (arrival time minus ``delay``, a per-row predicate).
    """
    if policy == "clock":
        wm = F.col(arrival) - F.lit(delay)
        out = df.withColumn("watermark", wm)
    else:
        source = F.col(ts) if policy == "bounded" else F.when(F.col(marker), F.col(ts))
        base = df.withColumn("_src", source)
        out = running(base, [], [seq], {"_wm": ("max", "_src")}, chunk=F.floor(F.col(seq) / chunk_rows),
                      include_current=False)
        out = out.withColumn("watermark", F.col("_wm") - F.lit(delay)).drop("_wm", "_src")
    return out.withColumn("is_late", F.coalesce(F.col(ts) < F.col("watermark"), F.lit(False)))


def split_late_rows(df: DataFrame, ts: str, seq: str, delay: int) -> tuple[DataFrame, DataFrame]:
    """(on-time rows, late rows): a row is late when its time is below the watermark it met."""
    audited = audit_lateness(df, ts, seq, delay)
    return audited.where(~F.col("is_late")), audited.where(F.col("is_late"))


def window_with_late_output(df: DataFrame, keys: list[str], ts: str, seq: str, size_ms: int,
                            delay: int) -> tuple[DataFrame, DataFrame]:
    """Counts per key and tumbling window; a row is diverted only if its window had closed on arrival."""
    audited = audit_lateness(df, ts, seq, delay)
    start = F.floor(F.col(ts) / size_ms) * size_ms
    audited = audited.withColumn("_ws", start)
    closed = F.coalesce(F.col("_ws") + size_ms - 1 <= F.col("watermark"), F.lit(False))
    counted = audited.where(~closed).groupBy(*keys, "_ws").agg(F.count("*").alias("n"))
    counts = counted.select(*keys, F.timestamp_millis(F.col("_ws").cast("bigint")).alias("window_start"), "n")
    return counts, audited.where(closed).drop("_ws")


def window_with_updates(df: DataFrame, keys: list[str], ts: str, seq: str, size_ms: int, delay: int,
                        lateness: int) -> DataFrame:
    """Window counts that fire once when the watermark passes the window, then once per late row.

    Per window: rows that arrive before the watermark reaches the window's
    last millisecond are counted into one ``first`` firing. A later row adds
    to the count and fires (``first`` if nothing fired yet, else ``update``)
    while the watermark is below the last millisecond plus ``lateness``;
    otherwise it is dropped. Windows still open at the end fire ``first``.
    """
    audited = audit_lateness(df, ts, seq, delay)
    audited = audited.withColumn("_ws", (F.floor(F.col(ts) / size_ms) * size_ms).cast("bigint"))
    last_ms = F.col("_ws") + size_ms - 1
    wm = F.col("watermark")
    on_time = wm.isNull() | (wm < last_ms)
    dropped = ~on_time & (wm >= last_ms + lateness)
    marked = audited.withColumn("_on", on_time).where(~F.coalesce(dropped, F.lit(False)))
    firsts = marked.where("_on").groupBy(*keys, "_ws").agg(F.count("*").alias("_n0"))
    late = marked.where(~F.col("_on"))
    late_w = Window.partitionBy(*keys, "_ws").orderBy(seq)
    late = late.select(*keys, "_ws", F.row_number().over(late_w).alias("_r"))
    late = late.join(firsts, [*keys, "_ws"], "left").withColumn("_n0", F.coalesce("_n0", F.lit(0)))
    first_rows = firsts.select(*keys, "_ws", F.lit(1).alias("emit_no"), F.lit("first").alias("kind"),
                               F.col("_n0").alias("n"))
    has_first = (F.col("_n0") > 0).cast("int")
    late_rows = late.select(*keys, "_ws", (F.col("_r") + has_first).cast("int").alias("emit_no"),
                            F.when((F.col("_r") == 1) & (F.col("_n0") == 0), "first").otherwise("update")
                            .alias("kind"), (F.col("_n0") + F.col("_r")).alias("n"))
    out = first_rows.unionByName(late_rows)
    return out.select(*keys, F.timestamp_millis("_ws").alias("window_start"), "emit_no", "kind",
                      F.col("n").cast("bigint").alias("n"))
