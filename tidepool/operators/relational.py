"""Projections, filters, row expansion, routing, SQL over views and partitioning."""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def project(df: DataFrame, exprs: dict[str, Column | str]) -> DataFrame:
    """Select and rename: ``{output name: column or SQL expression}``."""
    return df.select(*[(F.expr(e) if isinstance(e, str) else e).alias(n) for n, e in exprs.items()])


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows matching a column predicate or a SQL condition (pushed down to scans where possible)."""
    return df.where(predicate)


def flat_map(df: DataFrame, array: Column, name: str = "value", with_position: bool = False,
             keep_empty: bool = False) -> DataFrame:
    """Zero or more rows per input row, one per array element."""
    if with_position:
        gen = F.posexplode_outer(array) if keep_empty else F.posexplode(array)
        return df.select("*", gen.alias("pos", name))
    gen = F.explode_outer(array) if keep_empty else F.explode(array)
    return df.select("*", gen.alias(name))


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                   schema: str) -> DataFrame:
    """Iterator-to-iterator transform over Arrow batches of each partition."""
    return df.mapInPandas(fn, schema)


def route(df: DataFrame, branches: dict[str, Column], other: str | None = "other", name: str = "route") -> DataFrame:
    """Tag each row with the first branch whose predicate holds (or ``other``)."""
    tag = F.lit(other)
    for label, predicate in reversed(list(branches.items())):
        tag = F.when(predicate, F.lit(label)).otherwise(tag)
    return df.withColumn(name, tag)


def tags(df: DataFrame, branches: dict[str, Column], name: str = "tags") -> DataFrame:
    """Tag each row with every branch whose predicate holds (a row can go to several outputs)."""
    arr = F.array(*[F.when(p, F.lit(label)) for label, p in branches.items()])
    return df.withColumn(name, F.filter(arr, lambda t: t.isNotNull()))


def select_branch(tagged: DataFrame, label: str, name: str = "tags") -> DataFrame:
    return tagged.where(F.array_contains(F.col(name), label)).drop(name)


def sql(spark, query: str, **views: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for view, frame in views.items():
        frame.createOrReplaceTempView(view)
    return spark.sql(query)


def partition_by_hash(df: DataFrame, keys: list[str], n: int | None = None) -> DataFrame:
    """Co-locate equal keys in the same partition."""
    return df.repartition(n, *keys) if n else df.repartition(*keys)


def partition_by_range(df: DataFrame, keys: list[str], n: int | None = None) -> DataFrame:
    """Contiguous key ranges per partition (sampled boundaries)."""
    return df.repartitionByRange(n, *keys) if n else df.repartitionByRange(*keys)


def partition_by_expr(df: DataFrame, bucket: Column, n: int) -> DataFrame:
    """Rows go to the partition named by an integer bucket expression (e.g. even to 0, odd to 1)."""
    return df.repartitionById(n, F.pmod(bucket, F.lit(n)).cast("int"))


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin redistribution into ``n`` partitions."""
    return df.repartition(n)


def count_rows(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Pass rows through while counting them; read ``observation.get`` after an action."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("count")), obs
