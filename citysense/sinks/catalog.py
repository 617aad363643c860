"""Catalog tables for observations, sensors and nodes.

The three tables are external Parquet tables at folders the caller names.
Creating is idempotent. Resetting never deletes data: it drops the catalog
entries and recreates each table empty at a fresh folder, so earlier files
stay where they were for whoever still needs them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

TABLE_COLUMNS = {
    "observations": ("ts BIGINT, vsn STRING, sensor_path STRING, value_hrf DOUBLE, "
                     "hrf_unit STRING, lat DOUBLE, lon DOUBLE, community_area STRING, "
                     "chunk BIGINT"),
    "sensors": ("sensor_path STRING, sensor_type STRING, sensor_measure STRING, "
                "hrf_unit STRING, hrf_min DECIMAL(38,18), hrf_max DECIMAL(38,18)"),
    "nodes": ("node_id STRING, vsn STRING, lat DECIMAL(9,6), lon DECIMAL(9,6), "
              "community_area STRING, description STRING"),
}
PARTITIONING = {"observations": "PARTITIONED BY (chunk)"}


def _name(database: str | None, table: str) -> str:
    return f"{database}.{table}" if database else table


def create_tables(spark: SparkSession, root: str, database: str | None = None,
                  suffix: str = "") -> list[str]:
    """Create each table at ``<root>/<table><suffix>`` unless it exists."""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for table, columns in TABLE_COLUMNS.items():
        name = _name(database, table)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                  f"{PARTITIONING.get(table, '')} LOCATION '{root.rstrip('/')}/{table}{suffix}'")
        names.append(name)
    return names


def reset_tables(spark: SparkSession, root: str, database: str | None = None) -> list[str]:
    """Drop the catalog entries and recreate the tables empty at new folders."""
    for table in TABLE_COLUMNS:
        spark.sql(f"DROP TABLE IF EXISTS {_name(database, table)}")
    return create_tables(spark, root, database, suffix=f"-{uuid.uuid4().hex[:12]}")
