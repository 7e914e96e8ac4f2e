"""Ways to plug in user logic, from cheapest to most general.

* :func:`register_sql_function` - a SQL-bodied function, inlined by Catalyst.
* :func:`register_vectorized` - a pandas UDF (Arrow batches) callable from SQL.
* :func:`aggregate_mergeable` - a user aggregate with a partial step before the shuffle.
* :func:`apply_per_group` / :func:`cogroup_apply` - user code over whole
  groups or window groups (grouped ``applyInPandas``), for logic no built-in
  expresses; groups must be bounded (windows, not whole keys).
"""

from __future__ import annotations

from typing import Callable

import pickle

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """``CREATE TEMPORARY FUNCTION name(params) RETURNS type RETURN body``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def register_vectorized(spark: SparkSession, name: str, fn: Callable[..., pd.Series], returns: str):
    """Register a pandas (Arrow-batched) scalar function for DataFrame and SQL use."""
    udf = F.pandas_udf(fn, returns)
    spark.udf.register(name, udf)
    return udf


def apply_per_group(df: DataFrame, keys: list, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn`` on each group (e.g. ``[key, window]``) as one pandas DataFrame."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def cogroup_apply(a: DataFrame, b: DataFrame, keys: list, fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                  schema: str) -> DataFrame:
    """Run ``fn`` on the matching groups of two inputs together."""
    return a.groupBy(*keys).cogroup(b.groupBy(*keys)).applyInPandas(fn, schema)


def grouped_aggregate(fn: Callable[[pd.Series], object], returns: str):
    """A user aggregate over a whole group's values as a pandas Series (``groupBy().agg(udf(col))``).

    It has no partial step: each group's values meet in one task, so use it on
    bounded groups (windows) and prefer built-in aggregates otherwise.
    """
    return F.pandas_udf(fn, returns)


class MergeableAggregate:
    """A user aggregate whose states can be built apart and merged; states must be picklable and small."""

    def start(self):
        """The state of no rows."""
        raise NotImplementedError

    def add(self, state, rows: pd.DataFrame):
        """The state after some more rows (Arrow-backed columns, in no particular order)."""
        raise NotImplementedError

    def merge(self, a, b):
        """One state for the rows of both."""
        raise NotImplementedError

    def result(self, state) -> tuple:
        """The values of the result columns."""
        return (state,)


def aggregate_mergeable(df: DataFrame, keys: list[str], aggregate: MergeableAggregate, result_schema: str,
                        most_states: int = 100_000) -> DataFrame:
    """``keys`` and the columns of ``result_schema``, one row per key (null is a key as well).

    Each task reduces its rows to one state per key, and only states cross the shuffle: a key that
    holds a third of all rows sends as many states as there are tasks, not its rows. A task that meets over
    ``most_states`` keys passes its states on and starts afresh. An empty table gives no rows.
    """
    results = to_arrow_schema(StructType.fromDDL(result_schema))
    kept = df.select(*keys).schema
    key_schema = to_arrow_schema(kept)

    def packed(states: dict) -> pa.RecordBatch:
        columns = [pa.array([key[i] for key in states], field.type) for i, field in enumerate(key_schema)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(map(pickle.dumps, states.values()), pa.binary())], names=[*keys, "_state"])

    def reduce_rows(batches):
        states = {}
        for batch in batches:
            for key, rows in batch.to_pandas(types_mapper=pd.ArrowDtype).groupby(keys, dropna=False, sort=False):
                key = tuple(None if pd.isna(x) else x for x in key)
                states[key] = aggregate.add(states[key] if key in states else aggregate.start(), rows)
            if len(states) > most_states:
                yield packed(states)
                states = {}
        yield packed(states)

    def merge_states(table: pa.Table) -> pa.Table:
        state = aggregate.start()
        for x in table["_state"]:
            state = aggregate.merge(state, pickle.loads(x.as_py()))
        values = [pa.array([x], field.type) for x, field in zip(aggregate.result(state), results)]
        return pa.table([*table.select(keys).slice(0, 1).columns, *values], names=[*keys, *results.names])

    states = df.mapInArrow(reduce_rows, StructType([*kept.fields]).add("_state", "binary"))
    return states.groupBy(*keys).applyInArrow(merge_states, StructType([*kept.fields, *StructType.fromDDL(result_schema).fields]))


def register_table_function(spark: SparkSession, name: str, cls) -> None:
    """Register a Python table function (rows in, zero or more rows out) for ``LATERAL`` use in SQL."""
    from pyspark.sql.functions import udtf
    spark.udtf.register(name, udtf(cls) if not hasattr(cls, "func") else cls)
