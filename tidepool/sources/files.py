"""File readers: text lines, delimited files, Hadoop sequence files, folder watching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row per line in column ``value``."""
    reader = spark.read
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def read_csv(spark: SparkSession, path: str, schema: str, columns: list[str] | None = None,
             sep: str = ",", header: bool = False) -> DataFrame:
    """Typed delimited rows with an explicit schema; optionally keep a column subset."""
    df = spark.read.csv(path, schema=schema, sep=sep, header=header, mode="PERMISSIVE")
    return df.select(*columns) if columns else df


def read_delimited_values(spark: SparkSession, path: str, sep: str, data_type: str = "bigint") -> DataFrame:
    """A file of delimiter-separated primitives, one value per row in column ``value``."""
    return (spark.read.option("lineSep", sep).text(path)
            .select(F.expr(f"try_cast(trim(value) AS {data_type})").alias("value"))
            .where(F.col("value").isNotNull()))


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Hadoop sequence-file key/value pairs as a two-column DataFrame."""
    return spark.sparkContext.sequenceFile(path).toDF(["key", "value"])


def watch_files(spark: SparkSession, path: str, fmt: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder continuously (or once, with an ``availableNow`` trigger)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def from_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """A literal table, for parameters and small dimension data."""
    return spark.createDataFrame(rows, schema)


def sequence(spark: SparkSession, lo: int, hi: int, partitions: int | None = None) -> DataFrame:
    """Integers ``lo`` to ``hi`` inclusive, generated in parallel, in column ``id``."""
    return spark.range(lo, hi + 1, numPartitions=partitions)
