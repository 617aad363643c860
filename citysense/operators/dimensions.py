"""Loading the node and sensor dimension tables from digest metadata.

Stored keys are never overwritten: new rows are checked against the stored
table with an anti join and only absent keys are appended. Both tables are
dimensions (one row per node or sensor), so the per-key choices below run on
small inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citysense.functions.time import parse_digest_time
from citysense.operators.digest import sensor_path_of
from citysense.sources.digest import _decimal_text


class DimensionLoadError(ValueError):
    """A batch of dimension rows breaks a key rule; nothing was written."""


def node_rows_from_digest(raw_nodes: DataFrame) -> DataFrame:
    """One candidate row per node id: the earliest installation, ties to the
    smallest VSN, then address; unparsable starts sort last. The remaining
    columns break any further tie, so the choice never depends on row order."""
    w = Window.partitionBy("node_id").orderBy(
        parse_digest_time(F.col("start_timestamp")).asc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in
          ("vsn", "address", "lat", "lon", "description", "start_timestamp", "end_timestamp",
           "project_id")])
    first = (raw_nodes.where(F.col("node_id").isNotNull())
             .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1))
    return first.select(
        "node_id", "vsn", _decimal_text(F.col("lat"), "decimal(9,6)").alias("lat"),
        _decimal_text(F.col("lon"), "decimal(9,6)").alias("lon"),
        F.lit(None).cast("string").alias("community_area"), "description")


def absent_rows(candidates: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Candidate rows whose key is not stored yet."""
    return candidates.join(stored.select(key), key, "left_anti")


def sensor_batch(raw_sensors: DataFrame) -> DataFrame:
    """Digest sensors keyed by path, in the sensor table's columns."""
    unit = F.trim(F.col("hrf_unit"))
    return raw_sensors.select(
        sensor_path_of(F.col("subsystem"), F.col("sensor"), F.col("parameter")).alias("sensor_path"),
        F.col("subsystem").alias("sensor_type"), F.col("parameter").alias("sensor_measure"),
        F.when(unit != "", unit).alias("hrf_unit"),
        _decimal_text(F.col("hrf_minval"), "decimal(38,18)").alias("hrf_min"),
        _decimal_text(F.col("hrf_maxval"), "decimal(38,18)").alias("hrf_max"))


def sensor_key_violations(batch_paths: DataFrame, stored: DataFrame) -> DataFrame:
    """Per violated key and reason, the batch rows with that key.

    Reasons: ``null_key``, ``repeated_in_batch`` (more than one batch row,
    exact repeats included) and ``already_stored``.
    """
    per_key = batch_paths.groupBy("sensor_path").agg(F.count(F.lit(1)).alias("n_rows"))
    stored_keys = stored.select(F.col("sensor_path").alias("_s")).distinct() \
        .withColumn("_stored", F.lit(True))
    j = per_key.join(stored_keys, per_key["sensor_path"].eqNullSafe(stored_keys["_s"]), "left")
    reasons = F.filter(F.array(
        F.when(F.col("sensor_path").isNull(), F.lit("null_key")),
        F.when(F.col("n_rows") > 1, F.lit("repeated_in_batch")),
        F.when(F.col("_stored").isNotNull(), F.lit("already_stored"))),
        lambda r: r.isNotNull())
    return (j.select("sensor_path", "n_rows", F.explode(reasons).alias("reason"))
            .select("sensor_path", "reason", "n_rows"))


def new_sensor_rows(batch: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct new sensor rows and the keys that break the load rules
    (NULL key, or a new key given with differing values)."""
    distinct_rows = batch.distinct()
    new = absent_rows(distinct_rows.where(F.col("sensor_path").isNotNull()), stored,
                      "sensor_path")
    conflicting = (new.groupBy("sensor_path").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > 1).select("sensor_path"))
    null_keys = distinct_rows.where(F.col("sensor_path").isNull()).select("sensor_path")
    return new, conflicting.unionByName(null_keys)
