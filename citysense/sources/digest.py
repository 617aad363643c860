"""Readers for the archive digest: readings, nodes, sensors and provenance.

Digest files are CSV with a header row and UTC times ``yyyy/MM/dd HH:mm:ss``.
Columns are bound by header name, never by position, and read as text: the
public node names look numeric (``004``) and the value columns mix numbers,
``NA`` and hex board ids, so no type is inferred. Landed copies of the files
(Parquet tables of string columns) are read the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.functions.time import parse_digest_time

READING_COLUMNS = ("timestamp", "node_id", "subsystem", "sensor", "parameter",
                   "value_raw", "value_hrf")
NODE_COLUMNS = ("node_id", "project_id", "vsn", "address", "lat", "lon", "description",
                "start_timestamp", "end_timestamp")
SENSOR_COLUMNS = ("ontology", "subsystem", "sensor", "parameter", "hrf_unit", "hrf_minval",
                  "hrf_maxval", "datasheet")
PROVENANCE_COLUMNS = ("data_format_version", "project_id", "data_start_date",
                      "data_end_date", "creation_date", "url")


def _is_csv(path: str) -> bool:
    p = path.lower()
    return p.endswith(".csv") or p.endswith(".csv.gz")


def read_text_columns(spark: SparkSession, path: str, columns: tuple) -> DataFrame:
    """The named columns of one digest file (CSV or landed Parquet) as text."""
    if _is_csv(path):
        df = (spark.read.option("header", True).option("inferSchema", False)
              .option("enforceSchema", False).option("quote", '"').option("escape", '"')
              .option("multiLine", False).csv(path))
    else:
        df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def header_of(spark: SparkSession, csv_path: str) -> tuple:
    """Column names of one CSV file, from its first line."""
    first = spark.read.option("header", True).csv(csv_path).columns
    return tuple(first)


def read_readings_by_layout(spark: SparkSession, csv_paths: list[str],
                            null_value: str | None = None) -> DataFrame:
    """Readings from several files whose headers differ in order or extras.

    Files are grouped by header; each group is read with its own header and
    the groups are unioned by column name (a single multi-file read would
    apply one file's header to all). ``null_value`` is the text that marks a
    NULL field, when the files mark them; otherwise empty fields read as NULL.
    """
    groups: dict[tuple, list[str]] = {}
    for p in csv_paths:
        groups.setdefault(header_of(spark, p), []).append(p)
    parts = []
    for paths in groups.values():
        reader = (spark.read.option("header", True).option("inferSchema", False)
                  .option("quote", '"').option("escape", '"'))
        if null_value is not None:
            reader = reader.option("nullValue", null_value)
        df = reader.csv(paths)
        parts.append(df.select(*[F.col(c).cast("string").alias(c) for c in READING_COLUMNS]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_digest_readings(spark: SparkSession, path: str) -> DataFrame:
    return read_text_columns(spark, path, READING_COLUMNS)


def _decimal_text(c: F.Column, dtype: str) -> F.Column:
    t = F.btrim(c, F.lit(" \t\n\r\f\v"))
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"),
                  t.try_cast(dtype))


def typed_nodes(raw: DataFrame) -> DataFrame:
    """Node metadata with decimal coordinates and parsed installation times."""
    return raw.select(
        "node_id", "project_id", "vsn", "address",
        _decimal_text(F.col("lat"), "decimal(9,6)").alias("lat"),
        _decimal_text(F.col("lon"), "decimal(9,6)").alias("lon"),
        "description",
        parse_digest_time(F.col("start_timestamp")).alias("start_timestamp"),
        parse_digest_time(F.col("end_timestamp")).alias("end_timestamp"))


def read_digest_nodes(spark: SparkSession, path: str) -> DataFrame:
    return typed_nodes(read_text_columns(spark, path, NODE_COLUMNS))


def typed_sensors(raw: DataFrame) -> DataFrame:
    """Sensor metadata; datasheet bounds as decimals under the table names."""
    return raw.select(
        "ontology", "subsystem", "sensor", "parameter", "hrf_unit",
        _decimal_text(F.col("hrf_minval"), "decimal(38,18)").alias("hrf_min"),
        _decimal_text(F.col("hrf_maxval"), "decimal(38,18)").alias("hrf_max"),
        "datasheet")


def read_digest_sensors(spark: SparkSession, path: str) -> DataFrame:
    return typed_sensors(read_text_columns(spark, path, SENSOR_COLUMNS))


def typed_provenance(raw: DataFrame) -> DataFrame:
    """Provenance with parsed dates and the effective end of the window."""
    end = parse_digest_time(F.col("data_end_date"))
    created = parse_digest_time(F.col("creation_date"))
    return raw.select(
        F.trim(F.col("data_format_version")).try_cast("int").alias("data_format_version"),
        "project_id",
        parse_digest_time(F.col("data_start_date")).alias("data_start_date"),
        end.alias("data_end_date"), created.alias("creation_date"), "url",
        F.coalesce(end, created).alias("effective_end"))


def read_digest_provenance(spark: SparkSession, path: str) -> DataFrame:
    return typed_provenance(read_text_columns(spark, path, PROVENANCE_COLUMNS))
