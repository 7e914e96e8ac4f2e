"""Per-row analytics over an ordered key: shifts, running aggregates, count windows.

Spark evaluates a window function with every row of a partition key in one
task. A key holding a large share of all rows (a busy sensor or account)
would then land on a single executor. The ``chunk`` argument splits each key
into ordered chunks (see :func:`time_chunk`): the function runs per
``(key, chunk)`` and the few values that cross chunk borders (the previous
chunk's last row, its running totals, its row count) are computed on a
one-row-per-chunk table and joined back. With ``chunk=None`` the key is
processed whole.

Order columns are ascending; negate a column to sort it descending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.keys import join_null_safe


def _order(order: list[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def chunk_width(df: DataFrame, time: Column, rows: int = 500_000) -> int:
    """Width of equal time chunks that hold about ``rows`` rows of all keys together.

    More rows in the same time span give more chunks, so the work of a busy key
    spreads over more tasks. The span is taken between the outer hundredths of the
    rows, so that a few stray times don't stretch it. Runs one small aggregate.
    """
    bounds, n = df.agg(F.percentile_approx(time, [0.01, 0.99]), F.count(time)).first()
    return max(1, int((bounds[1] - bounds[0]) / 0.98 * rows / n)) if n else 1


def time_chunk(df: DataFrame, time: Column, rows: int = 500_000) -> Column:
    """The chunk of each row of ``df`` by ``time`` (a whole number), for the ``chunk`` arguments below."""
    return F.floor(time / chunk_width(df, time, rows))


def shift(df: DataFrame, keys: list[str], order: list[str | Column], cols: list[str], offset: int = -1,
          chunk: Column | None = None, prefix: str | None = None) -> DataFrame:
    """Add the value of ``cols`` from the previous (``offset=-1``) or next (``+1``) row of the key.

    Columns are named ``prev_<c>`` / ``next_<c>`` (or ``<prefix><c>``); null at the key's edge.
    """
    if offset not in (-1, 1):
        raise ValueError("offset must be -1 or 1")
    pre = prefix or ("prev_" if offset < 0 else "next_")
    fn = F.lag if offset < 0 else F.lead
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*_order(order))
        return df.select("*", *[fn(c).over(w).alias(pre + c) for c in cols])
    base = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*_order(order))
    edge = F.row_number().over(w) if offset < 0 else F.row_number().over(
        Window.partitionBy(*keys, "_chunk").orderBy(*[o.desc() for o in _order(order)]))
    local = base.select("*", *[fn(c).over(w).alias("_l_" + c) for c in cols], edge.alias("_edge"))
    okey = F.struct(*_order(order))
    vals = F.struct(*[F.col(c) for c in cols])
    pick = F.max_by(vals, okey) if offset < 0 else F.min_by(vals, okey)
    per_chunk = base.groupBy(*keys, "_chunk").agg(pick.alias("_v"))
    cw = Window.partitionBy(*keys).orderBy("_chunk")
    per_chunk = per_chunk.select(*keys, "_chunk", (F.lag if offset < 0 else F.lead)("_v").over(cw).alias("_x"))
    joined = join_null_safe(local, per_chunk, keys + ["_chunk"], "left")
    out = joined.select(*[c for c in df.columns],
                        *[F.when(F.col("_edge") == 1, F.col("_x")[c]).otherwise(F.col("_l_" + c)).alias(pre + c)
                          for c in cols])
    return out


_RUNNING = {"sum": (F.sum, F.sum), "min": (F.min, F.min), "max": (F.max, F.max), "count": (F.count, F.sum)}


def running(df: DataFrame, keys: list[str], order: list[str | Column], aggs: dict[str, tuple[str, str]],
            chunk: Column | None = None, include_current: bool = True) -> DataFrame:
    """Running aggregates up to and including each row: ``{out: (fn, col)}`` with fn in sum/min/max/count.

    With ``include_current=False`` only strictly earlier rows count (null for
    the first row). Rows with equal order values are still counted one at a
    time (a row frame), so ties must be broken by the order columns for a
    repeatable answer. ``max``/``min`` also work on struct columns.
    """
    run = Window.partitionBy(*keys, *(["_chunk"] if chunk is not None else [])).orderBy(*_order(order)) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1)
    if chunk is None:
        return df.select("*", *[_RUNNING[fn][0](c).over(run).alias(n) for n, (fn, c) in aggs.items()])
    base = df.withColumn("_chunk", chunk)
    local = base.select("*", *[_RUNNING[fn][0](c).over(run).alias("_l_" + n) for n, (fn, c) in aggs.items()])
    per_chunk = base.groupBy(*keys, "_chunk").agg(*[_RUNNING[fn][0](c).alias("_c_" + n)
                                                    for n, (fn, c) in aggs.items()])
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    per_chunk = per_chunk.select(*keys, "_chunk", *[_RUNNING[fn][1]("_c_" + n).over(before).alias("_p_" + n)
                                                    for n, (fn, c) in aggs.items()])
    joined = join_null_safe(local, per_chunk, keys + ["_chunk"], "left")

    def combine(n: str, fn: str) -> Column:
        l, p = F.col("_l_" + n), F.col("_p_" + n)
        if fn in ("sum", "count"):
            return F.when(p.isNull(), l).when(l.isNull(), p).otherwise(l + p)
        pick = F.least if fn == "min" else F.greatest
        return pick(l, p)
    return joined.select(*df.columns, *[combine(n, fn).alias(n) for n, (fn, c) in aggs.items()])


def row_numbers(df: DataFrame, keys: list[str], order: list[str | Column], name: str = "row_no",
                chunk: Column | None = None) -> DataFrame:
    """1-based position of each row within its key."""
    return running(df.withColumn("_one", F.lit(1)), keys, order, {name: ("count", "_one")}, chunk).drop("_one")


def next_delta(df: DataFrame, keys: list[str], order: list[str | Column], col: str, name: str = "next_delta",
               chunk: Column | None = None) -> DataFrame:
    """Next row's value minus this row's; the last row of a key gives 0."""
    out = shift(df, keys, order, [col], +1, chunk, prefix="_nx_")
    return out.withColumn(name, F.coalesce(F.col("_nx_" + col), F.col(col)) - F.col(col)).drop("_nx_" + col)


def running_extreme_row(df: DataFrame, keys: list[str], order: list[str | Column], by: list[str | Column],
                        cols: list[str], prefix: str = "top_", largest: bool = True) -> DataFrame:
    """For each row, the row with the greatest (or least) ``by`` so far; ties go to the later row."""
    run = Window.partitionBy(*keys).orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, 0)
    rank_key = F.struct(*_order(by), *_order(order))
    pick = F.max_by if largest else F.min_by
    best = pick(F.struct(*[F.col(c) for c in cols]), rank_key).over(run)
    out = df.withColumn("_best", best)
    return out.select(*df.columns, *[F.col("_best")[c].alias(prefix + c) for c in cols])


def running_concat(df: DataFrame, keys: list[str], order: list[str | Column], col: str, prefix: str = "",
                   sep: str = ",", name: str = "text") -> DataFrame:
    """Running text of every value so far. The output grows quadratically with the key's rows."""
    run = Window.partitionBy(*keys).orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, 0)
    values = F.collect_list(F.col(col).cast("string")).over(run)
    return df.withColumn(name, F.concat(F.lit(prefix), F.array_join(values, sep)))


def count_blocks(df: DataFrame, keys: list[str], order: list[str | Column], n: int,
                 chunk: Column | None = None) -> DataFrame:
    """Number rows per key and assign ``block_no`` = (row_no - 1) div n + 1 and ``block_pos`` 0..n-1."""
    numbered = row_numbers(df, keys, order, "_rn", chunk)
    return numbered.withColumn("block_no", (F.floor((F.col("_rn") - 1) / n) + 1).cast("bigint")) \
        .withColumn("block_pos", ((F.col("_rn") - 1) % n).cast("int")).drop("_rn")


def count_window(df: DataFrame, keys: list[str], order: list[str | Column], n: int, aggs: list[Column],
                 chunk: Column | None = None) -> DataFrame:
    """Aggregate every ``n`` consecutive rows of a key; an incomplete last block is not emitted."""
    blocks = count_blocks(df, keys, order, n, chunk)
    out = blocks.groupBy(*keys, "block_no").agg(F.count("*").alias("_size"), *aggs)
    return out.where(F.col("_size") == n).drop("_size")


def sliding_count_window(df: DataFrame, keys: list[str], order: list[str | Column], n: int, slide: int,
                         col: str, chunk: Column | None = None) -> DataFrame:
    """Every ``slide`` rows, the sum of the last (up to) ``n`` values; short leading windows are emitted.

    With ``chunk`` the key is not ordered in one task: row numbers and prefix
    sums are chunked running aggregates, and the window sum is
    ``prefix(k) - prefix(k - n)``, with ``prefix(k - n)`` found by an
    equi-join on the unique ``(key, row number)``. Prefix sums are exact
    decimals, so the difference equals the direct sum.
    """
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*_order(order))
        frame = w.rowsBetween(-(n - 1), 0)
        out = df.select(*keys, F.row_number().over(w).alias("row_no"),
                        F.count("*").over(frame).cast("int").alias("n_rows"),
                        F.sum(col).over(frame).alias("sum_" + col))
        return out.where(F.col("row_no") % slide == 0).withColumn("row_no", F.col("row_no").cast("bigint"))
    exact = df.withColumn("_x", F.col(col).cast("decimal(38,10)")).withColumn("_one", F.lit(1))
    run = running(exact, keys, order, {"row_no": ("count", "_one"), "_pre": ("sum", "_x")}, chunk)
    ends = run.where(F.col("row_no") % slide == 0).select(*keys, "row_no", "_pre")
    starts = run.select(*keys, (F.col("row_no") + n).alias("row_no"), F.col("_pre").alias("_before"))
    joined = join_null_safe(ends, starts, [*keys, "row_no"], "left")
    total = F.col("_pre") - F.coalesce(F.col("_before"), F.lit(0).cast("decimal(38,10)"))
    return joined.select(*keys, F.col("row_no").cast("bigint").alias("row_no"),
                         F.least(F.col("row_no"), F.lit(n)).cast("int").alias("n_rows"),
                         total.cast("double").alias("sum_" + col))


def count_window_fold(df: DataFrame, keys: list[str], order: list[str | Column], n: int, text_col: Column,
                      seed: str, chunk: Column | None = None) -> DataFrame:
    """Fold each complete block of ``n`` rows into ``seed`` followed by the rows' texts, in order."""
    blocks = count_blocks(df, keys, order, n, chunk).withColumn("_txt", text_col)
    out = blocks.groupBy(*keys, "block_no").agg(
        F.count("*").alias("_size"),
        F.array_sort(F.collect_list(F.struct("block_pos", "_txt"))).alias("_parts"))
    folded = F.aggregate("_parts", F.lit(seed), lambda acc, x: F.concat(acc, x["_txt"]))
    return out.where(F.col("_size") == n).select(*keys, "block_no", folded.alias("text"))
