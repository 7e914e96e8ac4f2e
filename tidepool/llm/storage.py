"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    Later steps then read files instead of recomputing, whichever executors are
    lost, and every step sees the same rows.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_few(table: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """A stored table of a few narrow columns, broadcast if it is proven short; else Spark shuffles both sides."""
    return F.broadcast(table) if table.count() <= most_rows else table
