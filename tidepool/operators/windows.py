"""Event-time windows: tumbling, sliding, session, and pane-based sliding windows.

Windows are ``[start, end)`` and epoch-aligned, as Spark's ``window``. Batch
and streaming inputs use the same expressions; streaming inputs need a
watermark (:func:`with_event_time`) for append output.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.keys import join_null_safe
from tidepool.session import checkpoint_root


def with_event_time(df: DataFrame, ts_col: str, delay: str) -> DataFrame:
    """Declare event time with a bounded-disorder watermark (largest time seen minus ``delay``)."""
    return df.withWatermark(ts_col, delay)


def with_ascending_time(df: DataFrame, ts_col: str) -> DataFrame:
    """Event time that never goes backwards: no tolerance for disorder."""
    return df.withWatermark(ts_col, "0 seconds")


def with_arrival_time(df: DataFrame, name: str = "arrival_at") -> DataFrame:
    """Stamp rows with the processing clock, for windows on arrival rather than on the data."""
    return df.withColumn(name, F.current_timestamp())


def _flatten_window(df: DataFrame, name: str = "window") -> DataFrame:
    rest = [c for c in df.columns if c != name]
    return df.select(F.col(f"{name}.start").alias("window_start"), F.col(f"{name}.end").alias("window_end"), *rest)


def tumble(df: DataFrame, keys: list[str], ts_col: str, size: str, aggs: list[Column],
           offset: str | None = None) -> DataFrame:
    """Aggregate per key and tumbling window; adds ``window_start`` and ``window_end``."""
    w = F.window(ts_col, size, size, offset) if offset else F.window(ts_col, size)
    return _flatten_window(df.groupBy(w.alias("window"), *keys).agg(*aggs))


def slide(df: DataFrame, keys: list[str], ts_col: str, size: str, step: str, aggs: list[Column]) -> DataFrame:
    """Aggregate per key and sliding window (each row lands in size/step windows).

    A slide longer than the size is a tumbling window on the slide, filtered
    to rows inside the first ``size`` of each step (Spark's ``window`` rejects it).
    """
    return _flatten_window(df.groupBy(F.window(ts_col, size, step).alias("window"), *keys).agg(*aggs))


def slide_sparse(df: DataFrame, keys: list[str], ts_col: str, size_s: int, step_s: int,
                 aggs: list[Column]) -> DataFrame:
    """Windows of ``size_s`` starting every ``step_s`` seconds when ``step_s > size_s``."""
    ts_s = F.unix_seconds(F.col(ts_col))
    start = F.floor(ts_s / step_s) * step_s
    inside = df.where(ts_s - start < size_s).withColumn("_ws", start)
    out = inside.groupBy("_ws", *keys).agg(*aggs)
    return out.select(F.timestamp_seconds("_ws").alias("window_start"),
                      F.timestamp_seconds(F.col("_ws") + size_s).alias("window_end"),
                      *[c for c in out.columns if c != "_ws"])


def sessionize(df: DataFrame, keys: list[str], ts_col: str, gap: str, aggs: list[Column]) -> DataFrame:
    """Session windows: rows of a key closer than ``gap`` merge (Spark merges at exactly one gap)."""
    return _flatten_window(df.groupBy(F.session_window(ts_col, gap).alias("window"), *keys).agg(*aggs))


_PARTIAL = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count}
_WHOLE = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.sum}


def sessions(df: DataFrame, keys: list[str], time: str, gap: float, aggs: dict[str, tuple[str, str]], chunk: Column) -> DataFrame:
    """Sessions of rows at most ``gap`` apart in ``time`` (a number): ``first_time``, ``last_time`` and ``aggs``.

    ``chunk`` ascends with time (see ``analytic.time_chunk``) and splits the rows of a
    busy key. Each chunk finds its own sessions; only its first and last one can go on in
    another chunk, so just these two are put in order over the whole key and merged.
    ``aggs`` is ``{out: (fn, col)}`` with fn in sum/min/max/count.
    """
    within = Window.partitionBy(*keys, "_chunk").orderBy(time)
    rows = df.withColumn("_chunk", chunk).withColumn("_new", (F.col(time) - F.lag(time).over(within) > gap).cast("long"))
    rows = rows.withColumn("_no", F.coalesce(F.sum("_new").over(within), F.lit(0)))
    parts = rows.groupBy(*keys, "_chunk", "_no").agg(
        F.min(time).alias("first_time"), F.max(time).alias("last_time"), *[_PARTIAL[fn](c).alias(n) for n, (fn, c) in aggs.items()])
    parts = parts.withColumn("_last_no", F.max("_no").over(Window.partitionBy(*keys, "_chunk")))
    at_edge = (F.col("_no") == 0) | (F.col("_no") == F.col("_last_no"))
    names = [*keys, "first_time", "last_time", *aggs]

    ordered = Window.partitionBy(*keys).orderBy("first_time")
    edges = parts.where(at_edge).withColumn("_new", (F.col("first_time") - F.lag("last_time").over(ordered) > gap).cast("long"))
    edges = edges.withColumn("_no", F.coalesce(F.sum("_new").over(ordered), F.lit(0)))
    merged = edges.groupBy(*keys, "_no").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        *[_WHOLE[fn](n).alias(n) for n, (fn, _) in aggs.items()])
    return parts.where(~at_edge).select(*names).unionByName(merged.select(*names))


def pane_slide(df: DataFrame, keys: list[str], ts_s_col: str, size_s: int, step_s: int,
               pane_aggs: dict[str, Column], merge: dict[str, Callable[[Column], Column]],
               finals: dict[str, Column] | None = None) -> DataFrame:
    """Sliding windows computed from one-step panes.

    Rows are first aggregated per key and pane (``floor(ts/step)``) with
    mergeable aggregates, so hot keys are combined map-side; each pane is
    then copied into the ``size/step`` windows holding it and merged. For
    the same output this moves far fewer rows than copying every input row.
    ``merge[name]`` combines the pane column ``name`` (e.g. ``F.max``).
    """
    if size_s % step_s:
        raise ValueError("window size must be a multiple of the step")
    pane = (F.floor(F.col(ts_s_col) / step_s) * step_s).cast("bigint")
    panes = df.groupBy(*keys, pane.alias("_pane")).agg(*[c.alias(n) for n, c in pane_aggs.items()])
    starts = F.sequence(F.col("_pane") - (size_s - step_s), F.col("_pane"), F.lit(step_s).cast("bigint"))
    exploded = panes.select(*keys, F.explode(starts).alias("_ws"), *pane_aggs.keys())
    out = exploded.groupBy(*keys, "_ws").agg(*[fn(F.col(n)).alias(n) for n, fn in merge.items()])
    out = out.select(*keys, F.timestamp_seconds("_ws").alias("window_start"),
                     F.timestamp_seconds(F.col("_ws") + size_s).alias("window_end"), *merge.keys())
    if finals:
        out = out.select(*out.columns, *[c.alias(n) for n, c in finals.items()])
    return out


_MERGE = {"min": F.least, "max": F.greatest,
          "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
          "count": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))}
_RUN = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.sum}


def pane_slide_long(df: DataFrame, keys: list[str], ts_s_col: str, size_s: int, step_s: int,
                    pane_aggs: dict[str, Column], frame_aggs: dict[str, str]) -> DataFrame:
    """Long sliding windows (e.g. 48 h every minute) without copying rows per window.

    1. Rows are aggregated into one-step panes per key (partial aggregation,
       skew-safe) and the panes are materialized once.
    2. A pane ``p`` lies in the windows starting in ``[p - size + step, p]``; the
       set of panes in a window only changes at ``p - size + step`` (enters)
       and ``p + step`` (leaves). Between two such change points every window
       has the same panes, hence the same aggregate.
    3. The aggregate at a change point ``e`` covers panes in
       ``[e, e + size - step]``. Time is cut into aligned blocks of ``size``, so
       that range spans at most two blocks: it is the merge of a suffix
       aggregate (from ``e`` to its block's end) and a prefix aggregate (from
       the next block's start to the range end). Both are running aggregates
       within a block, computed in one ordered pass each (van Herk / Gil-Werman).
    4. Each segment is expanded to its window starts, which are the output rows.

    ``frame_aggs`` maps each pane column to how panes merge: min, max, sum or
    count (for count, the pane column holds per-pane counts).
    """
    if size_s % step_s:
        raise ValueError("window size must be a multiple of the step")
    pane = (F.floor(F.col(ts_s_col) / step_s) * step_s).cast("bigint")
    panes = df.groupBy(*keys, pane.alias("_t")).agg(*[c.alias(n) for n, c in pane_aggs.items()],
                                                    F.count("*").alias("_rows"))
    # The panes feed several branches below; materialize them once (a reliable
    # checkpoint in the shared checkpoint folder) instead of recomputing the input.
    checkpoint_root(df.sparkSession)
    panes = panes.checkpoint()
    names = [*frame_aggs, "_rows"]
    how = {**frame_aggs, "_rows": "sum"}
    enters = panes.select(*keys, (F.col("_t") - (size_s - step_s)).alias("_e"))
    leaves = panes.select(*keys, (F.col("_t") + step_s).alias("_e"))
    points = enters.unionByName(leaves).distinct()
    typed = {n: panes.schema[n].dataType for n in names}

    def running_part(mark_time: Column, descending: bool) -> DataFrame:
        marks = points.select(*keys, "_e", mark_time.alias("_t"), F.lit(1).alias("_kind"),
                              *[F.lit(None).cast(typed[n]).alias(n) for n in names])
        rows = panes.select(*keys, F.lit(None).cast("bigint").alias("_e"), "_t", F.lit(0).alias("_kind"), *names)
        both = marks.unionByName(rows).withColumn("_blk", F.floor(F.col("_t") / size_s))
        order = [F.col("_t").desc() if descending else F.col("_t").asc(), F.col("_kind").asc()]
        run = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        out = both.select(*keys, "_e", "_kind", "_blk", *[_RUN[how[n]](n).over(run).alias(n) for n in names])
        return out.where(F.col("_kind") == 1).drop("_kind")

    suffix = running_part(F.col("_e"), descending=True)
    prefix = running_part(F.col("_e") + (size_s - step_s), descending=False)
    s_cols = [F.col(n).alias("_s_" + n) for n in names]
    p_cols = [F.col(n).alias("_p_" + n) for n in names]
    joined = join_null_safe(suffix.select(*keys, "_e", F.col("_blk").alias("_sb"), *s_cols),
                            prefix.select(*keys, "_e", F.col("_blk").alias("_pb"), *p_cols), [*keys, "_e"], "inner")
    same = F.col("_sb") == F.col("_pb")
    merged = joined.select(*keys, "_e", *[F.when(same, F.col("_s_" + n)).otherwise(
        _MERGE[how[n]](F.col("_s_" + n), F.col("_p_" + n))).alias(n) for n in names])
    nxt = Window.partitionBy(*keys).orderBy("_e")
    segs = merged.select(*keys, "_e", *names, F.lead("_e").over(nxt).alias("_next"))
    segs = segs.where((F.coalesce(F.col("_rows"), F.lit(0)) > 0) & F.col("_next").isNotNull())
    starts = F.sequence(F.col("_e"), F.col("_next") - step_s, F.lit(step_s).cast("bigint"))
    out = segs.select(*keys, F.explode(starts).alias("_ws"), *frame_aggs.keys())
    return out.select(*keys, F.timestamp_seconds("_ws").alias("window_start"),
                      F.timestamp_seconds(F.col("_ws") + size_s).alias("window_end"), *frame_aggs.keys())
