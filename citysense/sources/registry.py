"""Dimension tables of the database: nodes and sensors.

Registries are read from the database over JDBC, split into parallel key
ranges, with credentials from the environment; a Parquet copy of a registry
reads the same way without a database.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

NODE_REGISTRY_SCHEMA = (
    "node_id string, vsn string, lat decimal(9,6), lon decimal(9,6), "
    "community_area string, description string"
)
SENSOR_REGISTRY_SCHEMA = (
    "sensor_path string, sensor_type string, sensor_measure string, hrf_unit string, "
    "hrf_min decimal(38,18), hrf_max decimal(38,18)"
)


def read_node_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(NODE_REGISTRY_SCHEMA).parquet(path)


def read_sensor_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SENSOR_REGISTRY_SCHEMA).parquet(path)


def credentials_from_env(user_var: str = "DB_USER", password_var: str = "DB_PWD") -> dict:
    """JDBC user and password, taken from the environment only."""
    props = {}
    if os.environ.get(user_var):
        props["user"] = os.environ[user_var]
    if os.environ.get(password_var):
        props["password"] = os.environ[password_var]
    return props


def text_range_predicates(column: str, boundaries: list[str]) -> list[str]:
    """WHERE clauses that split a text key into contiguous ranges.

    Every non-NULL key satisfies exactly one range and NULL keys have their
    own clause, so the union of the ranges is the whole table once. The
    column name is quoted, so it matches a column created by Spark exactly.
    """
    column = '"' + column.replace('"', '""') + '"'
    bounds = sorted(set(boundaries))
    quoted = ["'" + b.replace("'", "''") + "'" for b in bounds]
    if not quoted:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    preds = [f"{column} < {quoted[0]}"]
    for lo, hi in zip(quoted, quoted[1:]):
        preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} >= {quoted[-1]}")
    preds.append(f"{column} IS NULL")
    return preds


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, *, key_column: str | None = None,
    key_boundaries: list[str] | None = None, numeric_bounds: tuple | None = None,
    num_partitions: int = 8, properties: dict | None = None, driver: str | None = None,
) -> DataFrame:
    """Read a database table in parallel ranges of its key.

    A numeric key with ``numeric_bounds=(lower, upper)`` uses Spark's
    partitioned JDBC scan; a text key uses one range predicate per task.
    """
    props = dict(credentials_from_env())
    props.update(properties or {})
    if driver:
        props["driver"] = driver
    if key_column and numeric_bounds is not None:
        lower, upper = numeric_bounds
        return spark.read.jdbc(url, table, column=key_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions,
                               properties=props)
    if key_column and key_boundaries:
        return spark.read.jdbc(url, table,
                               predicates=text_range_predicates(key_column, key_boundaries),
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)
