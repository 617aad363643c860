"""A project's digest as CSV files with headers, for the public.

    data.csv/        readings in ascending time, gzip; part-00000 comes first, and so on
    nodes.csv/       the project's nodes
    sensors.csv/     all sensors
    provenance.csv/  one row about this digest

The readings' order runs on from file to file, so joining the files without their headers gives
one sorted list of any length. A NULL is an empty field, and an empty text is a quoted one.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.functions.time import parse_digest_time
from citysense.operators.archive_stats import publishing_order
from citysense.operators.sequence import number_runs, sorted_by_range
from citysense.session import cut_lineage
from citysense.settings import DIGEST_TIME_FORMAT
from citysense.sources.digest import PROVENANCE_COLUMNS, READING_COLUMNS

DATA_FORMAT_VERSION = "1"
_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Stands for NULL while reading; without it quoted empty fields would count as NULL too.
_NULL = "\0"


def write_digest(readings: DataFrame, nodes: DataFrame, sensors: DataFrame, project: str, folder: str,
                 num_files: int | None = None, url: str | None = None) -> None:
    """Write the four parts to a new folder. The provenance covers the readings' time span."""
    ordered = sorted_by_range(readings.select(*READING_COLUMNS), publishing_order(), num_files)
    ordered.write.options(**_TEXT, compression="gzip").csv(f"{folder}/data.csv")
    nodes.write.options(**_TEXT).csv(f"{folder}/nodes.csv")
    sensors.write.options(**_TEXT).csv(f"{folder}/sensors.csv")
    time = parse_digest_time(F.col("timestamp"))
    shown = lambda c: F.date_format(c, DIGEST_TIME_FORMAT)
    provenance = readings.agg(shown(F.min(time)).alias("data_start_date"), shown(F.max(time)).alias("data_end_date")).select(
        "*", F.lit(DATA_FORMAT_VERSION).alias("data_format_version"), F.lit(project).alias("project_id"),
        F.lit(datetime.now(UTC).strftime("%Y/%m/%d %H:%M:%S")).alias("creation_date"), F.lit(url).cast("string").alias("url"))
    provenance.select(*PROVENANCE_COLUMNS).write.options(**_TEXT).csv(f"{folder}/provenance.csv")


def read_digest_part(spark: SparkSession, folder: str, part: str) -> DataFrame:
    """One part (``data``, ``nodes``, ``sensors`` or ``provenance``) as text columns."""
    return spark.read.options(**_TEXT, nullValue=_NULL, multiLine=True).csv(f"{folder}/{part}.csv")


def read_digest_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """The readings with ``seq``, their 1-based position over all files."""
    name = F.col("_metadata.file_name")
    rows = read_digest_part(spark, folder, "data").select(
        *READING_COLUMNS, name.alias("_file"), F.regexp_extract(name, r"^part-(\d+)", 1).cast("long").alias("_place"))
    # A gzip file is read by one task from start to end, so its rows get consecutive numbers.
    placed = cut_lineage(rows.withColumn("_at", F.monotonically_increasing_id()))
    return number_runs(placed, "_file", "_place", "_at", "seq")
