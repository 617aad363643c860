"""The project's catalog tables: rebuilding them from registries and messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.operators.enrich import accepted_air_quality, enrich, parse_messages
from citysense.plans import inputs
from citysense.session import scratch_path
from citysense.sinks.catalog import TABLE_COLUMNS, reset_tables
from citysense.sinks.observations import with_chunk

DATABASE = "citysense"


def _insert(rows: DataFrame, name: str) -> None:
    rows.select(*rows.sparkSession.table(name).columns).write.insertInto(name)


def fill_tables(spark: SparkSession, tables_dir: str, database: str) -> None:
    """Fill the dimension tables, then add the observations looked up in them."""
    _insert(inputs.sensors(spark, tables_dir), f"{database}.sensors")
    _insert(inputs.nodes(spark, tables_dir), f"{database}.nodes")
    readings = accepted_air_quality(parse_messages(inputs.messages(spark, tables_dir), keep=()))
    facts = enrich(readings, spark.table(f"{database}.nodes"), spark.table(f"{database}.sensors"))
    _insert(with_chunk(facts), f"{database}.observations")


def filled_columns(spark: SparkSession, database: str) -> DataFrame:
    """For each column of the tables (but the chunk) the rows of its table and those it is filled in."""
    def of(table: str) -> DataFrame:
        rows = spark.table(f"{database}.{table}")
        columns = [c for c in rows.columns if c != "chunk"]
        counts = rows.agg(F.count("*").alias("n_rows"), F.array(*[F.count(c) for c in columns]).alias("filled"))
        names = F.array(*[F.lit(c) for c in columns])
        each = F.posexplode(F.arrays_zip(names.alias("column_name"), F.col("filled").alias("n_filled"))).alias("at", "column")
        return counts.select("n_rows", each).select(
            F.lit(table).alias("table_name"), (F.col("at") + 1).alias("position"), F.col("column.column_name").alias("column_name"), "n_rows", F.col("column.n_filled").alias("n_filled"))
    return reduce(DataFrame.union, [of(table) for table in TABLE_COLUMNS])


def rebuild_observation_tables(spark: SparkSession, tables_dir: str, database: str = DATABASE, root: str | None = None) -> DataFrame:
    """Drop the three tables, make them anew under ``root``, fill them and say what they hold."""
    reset_tables(spark, root or scratch_path(spark, "catalog"), database)
    fill_tables(spark, tables_dir, database)
    return filled_columns(spark, database)
