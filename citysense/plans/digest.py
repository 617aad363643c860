"""Jobs over the archive digest: readers, conversion, backfill and audits,
and loading of the dimension tables from digest metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.operators import archive_stats as A
from citysense.operators import digest as D
from citysense.operators import dimensions as M
from citysense.operators.enrich import accepted_air_quality, enrich
from citysense.plans import inputs
from citysense.session import scratch_path, table_path, use_utc
from citysense.sinks.digest_files import read_digest_in_order, write_digest
from citysense.sinks.observations import read_observations, write_time_chunked
from citysense.sources import digest as S
from citysense.sources.registry import NODE_REGISTRY_SCHEMA, SENSOR_REGISTRY_SCHEMA

PROJECT = "chicago"
DIGEST = "chicago.complete"


def _path(tables_dir: str, name: str) -> str:
    return table_path(tables_dir, name)


def _raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return S.read_digest_readings(spark, _path(tables_dir, "digest_readings"))


def _raw_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return S.read_text_columns(spark, _path(tables_dir, "digest_nodes"), S.NODE_COLUMNS)


def read_digest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_readings(spark, tables_dir)


def read_digest_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return S.read_digest_nodes(spark, _path(tables_dir, "digest_nodes"))


def read_digest_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return S.read_digest_sensors(spark, _path(tables_dir, "digest_sensors"))


def read_digest_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return S.read_digest_provenance(spark, _path(tables_dir, "digest_provenance"))


def convert_digest_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings written once as a Parquet table partitioned by chunk.

    Well compressed files hold far more rows than a task can sort in memory, so the rows are
    first spread over tasks by their size."""
    typed = D.typed_readings(_raw_readings(spark, tables_dir).hint("rebalance", "timestamp", "node_id"))
    path = scratch_path(spark, "digest-typed")
    (typed.sortWithinPartitions("chunk", "ts").write.mode("overwrite")
     .partitionBy("chunk").parquet(path))
    back = spark.read.parquet(path)
    return back.select("ts", "node_id", "subsystem", "sensor", "parameter", "sensor_path",
                       "value_raw", "value_hrf", "value", F.col("chunk").cast("bigint"))


def backfill_rows(spark: SparkSession, tables_dir: str, project: str = PROJECT) -> DataFrame:
    """Published digest readings as observation facts (lazy plan)."""
    nodes = S.typed_nodes(_raw_nodes(spark, tables_dir))
    readings = D.backfill_readings(_raw_readings(spark, tables_dir), nodes, project)
    return enrich(accepted_air_quality(readings), inputs.nodes(spark, tables_dir),
                  inputs.sensors(spark, tables_dir))


def backfill_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the observations table from the digest, chunked by time."""
    path = scratch_path(spark, "backfill")
    write_time_chunked(backfill_rows(spark, tables_dir), path)
    return read_observations(spark, path)


def publication_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes = S.typed_nodes(_raw_nodes(spark, tables_dir))
    return D.publication_status(_raw_readings(spark, tables_dir), nodes, PROJECT)


def node_capabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.node_capabilities(_raw_nodes(spark, tables_dir))


def capability_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.capability_mismatch(_raw_nodes(spark, tables_dir),
                                 _raw_readings(spark, tables_dir))


def provenance_window_audit(spark: SparkSession, tables_dir: str,
                            digest: str = DIGEST) -> DataFrame:
    """Readings before, inside and after the digest's publishing window."""
    prov = read_digest_provenance(spark, tables_dir).where(F.col("project_id") == digest)
    row = prov.select("data_start_date", "effective_end").orderBy("data_start_date").first()
    start, end = (row[0], row[1]) if row else (None, None)
    return D.window_audit(_raw_readings(spark, tables_dir), start, end)


def sort_readings_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings in publishing order, written as an ordered export."""
    ordered = A.sorted_export(_raw_readings(spark, tables_dir))
    path = scratch_path(spark, "sorted-export")
    ordered.sortWithinPartitions("seq").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_project_digest(spark: SparkSession, tables_dir: str, project: str = PROJECT) -> DataFrame:
    """Publish a project's readings and metadata as CSV files; the readings as read back from them."""
    raw, nodes = _raw_readings(spark, tables_dir), _raw_nodes(spark, tables_dir)
    folder = scratch_path(spark, "digest")
    published = D.published_readings(raw, S.typed_nodes(nodes), project)
    sensors = S.read_text_columns(spark, _path(tables_dir, "digest_sensors"), S.SENSOR_COLUMNS)
    write_digest(published, nodes.where(F.col("project_id") == project), sensors, project, folder)
    return read_digest_in_order(spark, folder)


def node_uptime_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.reporting_sessions(_raw_readings(spark, tables_dir))


def session_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.silences(_raw_readings(spark, tables_dir))


def particle_sensor_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.calibrate_particle_sensors(_raw_readings(spark, tables_dir))


def stuck_sensor_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.stuck_runs(_raw_readings(spark, tables_dir))


def robust_outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.robust_spread(_raw_readings(spark, tables_dir))


def digest_stream_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill rows against streamed rows per node, sensor and UTC day."""
    from citysense.plans.observations import enriched_rows

    def per_day(df, name):
        return (df.groupBy("vsn", "sensor_path", F.to_date(F.timestamp_seconds("ts")).alias("day"))
                .agg(F.count(F.lit(1)).alias(name)))
    keys = ["vsn", "sensor_path", "day"]
    a = per_day(backfill_rows(spark, tables_dir), "n_digest")
    b = per_day(enriched_rows(spark, tables_dir), "n_stream")
    cond = a["vsn"].eqNullSafe(b["vsn"]) & a["sensor_path"].eqNullSafe(b["sensor_path"]) \
        & (a["day"] == b["day"])
    j = a.join(b, cond, "full")
    nd = F.coalesce(a["n_digest"], F.lit(0))
    ns = F.coalesce(b["n_stream"], F.lit(0))
    return j.select(*[F.coalesce(a[k], b[k]).alias(k) for k in keys],
                    nd.alias("n_digest"), ns.alias("n_stream"), (nd - ns).alias("difference"))


def unified_observation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive and stream as one observations table, stored in time chunks."""
    from citysense.plans.observations import enriched_rows

    path = scratch_path(spark, "history")
    write_time_chunked(D.merge_histories(backfill_rows(spark, tables_dir), enriched_rows(spark, tables_dir)), path)
    return spark.read.parquet(path).drop("chunk")


def sensor_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sensor_drift(_raw_readings(spark, tables_dir), inputs.nodes(spark, tables_dir))


# Dimension loading -----------------------------------------------------------

def _copy_table(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def insert_nodes_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append digest nodes whose id is not stored; stored rows win."""
    table = scratch_path(spark, "nodes")
    _copy_table(inputs.nodes(spark, tables_dir), table)
    added = M.absent_rows(M.node_rows_from_digest(_raw_nodes(spark, tables_dir)),
                          spark.read.schema(NODE_REGISTRY_SCHEMA).parquet(table), "node_id")
    _append_checked(spark, added, table, NODE_REGISTRY_SCHEMA)
    return spark.read.schema(NODE_REGISTRY_SCHEMA).parquet(table)


def _append_checked(spark: SparkSession, rows: DataFrame, table: str, schema: str) -> None:
    """Append rows computed from ``table`` itself: materialise them in the
    shared scratch folder first, so the read of the table finishes before
    the write into it begins."""
    staged = scratch_path(spark, "staged")
    rows.write.mode("errorifexists").parquet(staged)
    spark.read.schema(schema).parquet(staged).write.mode("append").parquet(table)


def insert_sensors_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate all digest sensors as one batch; append only if every key is
    present, unique in the batch and not stored. Returns the violations."""
    table = scratch_path(spark, "sensors")
    _copy_table(inputs.sensors(spark, tables_dir), table)
    use_utc(spark)
    batch = M.sensor_batch(S.read_text_columns(spark, _path(tables_dir, "digest_sensors"),
                                               S.SENSOR_COLUMNS))
    stored = spark.read.schema(SENSOR_REGISTRY_SCHEMA).parquet(table)
    violations = M.sensor_key_violations(batch.select("sensor_path"), stored)
    staged = scratch_path(spark, "violations")
    violations.write.mode("errorifexists").parquet(staged)
    found = spark.read.parquet(staged)
    if found.limit(1).count() == 0:
        _append_checked(spark, batch, table, SENSOR_REGISTRY_SCHEMA)
    return found


def load_dimension_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the sensors and nodes tables from digest metadata; report counts."""
    use_utc(spark)
    sensors_table = scratch_path(spark, "sensors")
    nodes_table = scratch_path(spark, "nodes")
    _copy_table(inputs.sensors(spark, tables_dir), sensors_table)
    _copy_table(inputs.nodes(spark, tables_dir), nodes_table)
    stored_sensors = spark.read.schema(SENSOR_REGISTRY_SCHEMA).parquet(sensors_table)
    stored_nodes = spark.read.schema(NODE_REGISTRY_SCHEMA).parquet(nodes_table)
    batch = M.sensor_batch(S.read_text_columns(spark, _path(tables_dir, "digest_sensors"),
                                               S.SENSOR_COLUMNS))
    new_sensors, bad = M.new_sensor_rows(batch, stored_sensors)
    bad_keys = bad.limit(5).collect()
    if bad_keys:
        raise M.DimensionLoadError(
            f"new sensor keys that are NULL or given with differing values: {bad_keys}")
    new_nodes = M.absent_rows(M.node_rows_from_digest(_raw_nodes(spark, tables_dir)),
                              stored_nodes, "node_id")
    before_s, before_n = stored_sensors.count(), stored_nodes.count()
    staged_s, staged_n = scratch_path(spark, "staged"), scratch_path(spark, "staged")
    new_sensors.write.parquet(staged_s)
    new_nodes.write.parquet(staged_n)
    add_s = spark.read.schema(SENSOR_REGISTRY_SCHEMA).parquet(staged_s)
    add_n = spark.read.schema(NODE_REGISTRY_SCHEMA).parquet(staged_n)
    add_s.write.mode("append").parquet(sensors_table)
    add_n.write.mode("append").parquet(nodes_table)
    counts = [("sensors", before_s, add_s.count()), ("nodes", before_n, add_n.count())]
    return spark.createDataFrame(
        [(t, b, a, b + a) for t, b, a in counts],
        "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")
