"""Readers for the input tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citysense.session import table_path, use_utc
from citysense.sources.registry import read_node_registry, read_sensor_registry
from citysense.sources.topic import read_messages


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_messages(spark, table_path(tables_dir, "wire_messages"))


def nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_node_registry(spark, table_path(tables_dir, "node_registry"))


def sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sensor_registry(spark, table_path(tables_dir, "sensor_registry"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))
