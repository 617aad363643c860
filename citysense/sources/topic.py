"""Broker topic readers.

A topic is read either live from Kafka (``format("kafka")``) or from a landed
copy with the same columns as Spark's Kafka source (``topic, partition,
offset, timestamp, timestamp_type, key, value``), as written by a connector
sink. Both give the same DataFrame, so the jobs do not care which is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.settings import READINGS_TOPIC

MESSAGE_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, "
    "timestamp_type int, key binary, value binary"
)


def read_messages(spark: SparkSession, path: str, topic: str = READINGS_TOPIC) -> DataFrame:
    """Every retained message of one topic from a landed topic table.

    The topic filter is pushed down to the Parquet scan.
    """
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path).where(F.col("topic") == topic)


def read_messages_kafka(
    spark: SparkSession, bootstrap_servers: str, topic: str = READINGS_TOPIC,
    starting_offsets: str = "earliest", options: dict | None = None,
) -> DataFrame:
    """Batch read of a Kafka topic from the given offsets to the latest."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def stream_messages(
    spark: SparkSession, path: str, topic: str = READINGS_TOPIC,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a landed topic folder; new files are new offsets.

    With a fresh checkpoint the stream starts from the earliest landed file
    (all retained history); with an existing one it resumes where it stopped.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).where(F.col("topic") == topic)


def stream_messages_kafka(
    spark: SparkSession, bootstrap_servers: str, topic: str = READINGS_TOPIC,
    starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Kafka subscription; ``startingOffsets`` only applies to a new checkpoint."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def payload_only(messages: DataFrame) -> DataFrame:
    """Keep each message's payload bytes, unchanged."""
    return messages.select("value")
