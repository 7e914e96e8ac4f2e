"""Aggregations: whole-table and grouped aggregates, extreme rows, concatenation,
distinct counts, word counts, changelogs and iteration."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import tokens
from tidepool.session import checkpoint_root


def aggregate(df: DataFrame, aggs: list[Column]) -> DataFrame:
    """Whole-table aggregates, computed together (partial per task, then merged)."""
    return df.agg(*aggs)


def group_aggregate(df: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    return df.groupBy(*keys).agg(*aggs)


def extreme_row(df: DataFrame, keys: list[str], by: list[str], largest: bool = False) -> DataFrame:
    """The whole row with the lexicographically smallest (or largest) ``by``, globally or per group."""
    rest = [c for c in df.columns if c not in keys]
    pick = F.max_by if largest else F.min_by
    row = pick(F.struct(*rest), F.struct(*by)).alias("_r")
    out = df.groupBy(*keys).agg(row) if keys else df.agg(row)
    return out.select(*keys, "_r.*")


def group_concat(df: DataFrame, keys: list[str], col: str, order: list[str], sep: str = "") -> DataFrame:
    """Concatenate a group's values in ``order``."""
    parts = F.array_sort(F.collect_list(F.struct(*order, F.col(col).alias("_v"))))
    return df.groupBy(*keys).agg(F.array_join(F.transform(parts, lambda x: x["_v"]), sep).alias(col))


def distinct(df: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Distinct rows, or the first row seen for each distinct ``on``."""
    return df.dropDuplicates(on) if on else df.distinct()


def count_distinct(df: DataFrame, keys: list[str], col: str, name: str = "n") -> DataFrame:
    """Exact distinct count per group; on a stream the set form is used (streams reject countDistinct)."""
    if df.isStreaming:
        return df.groupBy(*keys).agg(F.size(F.collect_set(col)).cast("long").alias(name))
    return df.groupBy(*keys).agg(F.countDistinct(col).alias(name))


def word_count(df: DataFrame, col: str, ts_col: str | None = None, size: str | None = None,
               step: str | None = None) -> DataFrame:
    """Token counts, running or per tumbling/sliding window of ``ts_col``."""
    words = df.select(*([ts_col] if ts_col else []), F.explode(tokens(F.col(col))).alias("word"))
    if size:
        w = F.window(ts_col, size, step) if step else F.window(ts_col, size)
        out = words.groupBy(w.alias("w"), "word").count()
        return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")
    return words.groupBy("word").count()


def changelog_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """Retract-and-add log of per-key counts: additions 1..k and retractions 1..k-1."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("_k"))
    adds = counts.select(*keys, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_k"))).alias("count"),
                         F.lit(True).alias("is_add"))
    rets = counts.where(F.col("_k") > 1).select(
        *keys, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_k") - 1)).alias("count"),
        F.lit(False).alias("is_add"))
    return adds.unionByName(rets)


def materialize(log: DataFrame, keys: list[str], value: str = "count") -> DataFrame:
    """Apply a changelog: rows whose additions outnumber their retractions."""
    net = log.groupBy(*keys, value).agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("_net"))
    return net.where(F.col("_net") > 0).drop("_net")


def iterate(df: DataFrame, step: Callable[[DataFrame], DataFrame], max_iter: int,
            until: Callable[[DataFrame, DataFrame], bool] | None = None, checkpoint_every: int = 1) -> DataFrame:
    """Feed a table through ``step`` up to ``max_iter`` times or until ``until(previous, current)``.

    Each step is a distributed job; lineage is cut with ``checkpoint`` in the
    session's shared checkpoint folder so long loops do not grow the plan.
    """
    checkpoint_root(df.sparkSession)
    current = df
    for i in range(max_iter):
        nxt = step(current)
        if (i + 1) % checkpoint_every == 0:
            nxt = nxt.checkpoint()
        if until is not None and until(current, nxt):
            return nxt
        current = nxt
    return current


def iterate_delta(solution: DataFrame, workset: DataFrame, keys: list[str],
                  step: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]], max_iter: int) -> DataFrame:
    """Delta iteration: ``step(solution, workset)`` returns changed rows and the next workset;
    changed rows replace their keys in the solution until the workset is empty."""
    checkpoint_root(solution.sparkSession)
    for _ in range(max_iter):
        if workset.isEmpty():
            break
        delta, workset = step(solution, workset)
        solution = solution.join(delta.select(*keys), keys, "left_anti").unionByName(delta).checkpoint()
        workset = workset.checkpoint()
    return solution


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int, name: str = "rank_no") -> DataFrame:
    """First ``n`` rows of each group in ``order`` (planned with a per-task group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Global top ``n`` (each task keeps ``n`` rows before the final merge)."""
    return df.orderBy(*order).limit(n)


def first_n(df: DataFrame, n: int, order: list[str] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` in ``order`` for a repeatable answer."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def sort_partitions(df: DataFrame, order: list[Column | str]) -> DataFrame:
    return df.sortWithinPartitions(*order)


def order_by(df: DataFrame, order: list[Column]) -> DataFrame:
    return df.orderBy(*order)


def union_all(*dfs: DataFrame) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def connect(a: DataFrame, b: DataFrame, map_a: Callable[[DataFrame], DataFrame],
            map_b: Callable[[DataFrame], DataFrame], tag: str = "source") -> DataFrame:
    """Map two differently shaped inputs to one schema and union them, tagged by origin."""
    return map_a(a).withColumn(tag, F.lit("a")).unionByName(map_b(b).withColumn(tag, F.lit("b")),
                                                             allowMissingColumns=True)
