"""Message-topic sources (Kafka protocol)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, brokers: str, topics: str | list[str], start: str = "latest",
               start_timestamp: int | None = None, options: dict | None = None) -> DataFrame:
    """String records of one or more topics as a stream.

    Resuming comes from the query checkpoint; ``start`` only applies to a
    fresh query ("latest", "earliest" or a JSON offset map). Each row keeps
    ``topic``, ``partition``, ``offset`` and ``timestamp`` so that jobs can
    order by position. Needs the Kafka connector on the classpath.
    """
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", names))
    if start_timestamp is not None:
        reader = reader.option("startingTimestamp", str(start_timestamp))
    else:
        reader = reader.option("startingOffsets", start)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrived_at"))


def read_topic_json(spark: SparkSession, brokers: str, topic: str, schema, start: str = "latest") -> DataFrame:
    """Records whose value is JSON, decoded with an explicit schema, with their log position."""
    raw = read_topic(spark, brokers, topic, start)
    return raw.select("msg_key", "topic", "kafka_partition", "kafka_offset", "arrived_at",
                      F.from_json("payload", schema).alias("value"))
