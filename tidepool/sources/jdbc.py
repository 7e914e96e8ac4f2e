"""Relational tables read through JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              properties: dict | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, trim_strings: bool = True) -> DataFrame:
    """Scan a table or a query. A partition column splits the scan into parallel range reads."""
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    # Spark splits only tables into ranges, so a query is read as a derived table.
    reader = reader.option("dbtable", table if query is None else f"({query}) q")
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    df = reader.load()
    if trim_strings:
        df = df.select(*[F.trim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType)
                         else F.col(f.name) for f in df.schema.fields])
    return df
