"""Jobs over the readings topic: decoding, the enrichment job and its side
outputs, and the table writes that store observation facts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.operators.enrich import (
    accepted_air_quality, air_quality_readings, decode_messages, enrich, parse_messages,
    rejected_readings, rejects_of, required_fields_ok, split_required, typed_fields,
)
from citysense.plans import inputs
from citysense.session import scratch_path
from citysense.sinks.observations import (
    append_rejects, chunk_summary, read_observations, read_time_range,
    write_batch_replay_safe, write_batches_replay_safe, write_time_chunked,
)


def parse_wire_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each readings-topic message decoded into typed fields (NULL when bad)."""
    return parse_messages(inputs.messages(spark, tables_dir))


def enriched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation facts of every accepted air-quality message (lazy plan)."""
    parsed = parse_messages(inputs.messages(spark, tables_dir), keep=())
    return enrich(accepted_air_quality(parsed), inputs.nodes(spark, tables_dir),
                  inputs.sensors(spark, tables_dir))


def run_enrichment(spark: SparkSession, tables_dir: str, observations_path: str,
                   rejects_path: str) -> None:
    """The enrichment batch job.

    Reads both registries afresh, writes messages without a usable time to
    the rejects table and appends the facts to the chunked observations table.
    Messages are decoded once: the filtered readings are kept (in memory,
    spilling to disk) for both outputs, with the payload text only on the
    rows that become rejects.
    """
    decoded = typed_fields(decode_messages(inputs.messages(spark, tables_dir),
                                           ("partition", "offset"), payload=True))
    filtered = air_quality_readings(decoded).withColumn(
        "payload", F.when(F.col("ts").isNull(), F.col("payload")))
    filtered.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append_rejects(rejects_of(filtered), rejects_path)
        facts = enrich(filtered.where(required_fields_ok()), inputs.nodes(spark, tables_dir),
                       inputs.sensors(spark, tables_dir))
        write_time_chunked(facts, observations_path)
    finally:
        filtered.unpersist()


def enrich_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: air-quality readings with location and unit, as stored."""
    base = scratch_path(spark, "enrich")
    obs, rej = f"{base}/observations", f"{base}/rejects"
    run_enrichment(spark, tables_dir, obs, rej)
    return read_observations(spark, obs)


def quarantine_rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air-quality messages without a usable time, written to the rejects table."""
    path = scratch_path(spark, "rejects")
    append_rejects(rejected_readings(inputs.messages(spark, tables_dir)), path)
    return spark.read.parquet(path).select("partition", "offset", "payload",
                                           "sensor_path", "reason")


def split_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept/reject flag of every air-quality message."""
    filtered = air_quality_readings(parse_wire_messages(spark, tables_dir))
    return split_required(filtered).select("partition", "offset", "accepted")


def insert_raw_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed readings of any path appended unenriched to an observations table."""
    parsed = parse_messages(inputs.messages(spark, tables_dir), keep=())
    raw = (parsed.where(F.col("ts").isNotNull() & F.col("sensor_path").isNotNull())
           .select("ts", F.col("node_id").alias("vsn"), "sensor_path",
                   F.col("value_hrf").cast("double").alias("value_hrf"),
                   F.lit(None).cast("string").alias("hrf_unit"),
                   F.lit(None).cast("double").alias("lat"),
                   F.lit(None).cast("double").alias("lon"),
                   F.lit(None).cast("string").alias("community_area")))
    path = scratch_path(spark, "raw-observations")
    write_time_chunked(raw, path)
    return read_observations(spark, path)


def write_time_chunked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the facts in chunk partitions; report rows per chunk written."""
    path = scratch_path(spark, "chunked")
    write_time_chunked(enriched_rows(spark, tables_dir), path)
    return chunk_summary(spark, path)


def read_time_range_pruned(spark: SparkSession, tables_dir: str,
                           start: int = 1_768_000_000, end: int = 1_769_500_000) -> DataFrame:
    """Facts with ts in [start, end) read from only the overlapping chunks."""
    path = scratch_path(spark, "chunked")
    write_time_chunked(enriched_rows(spark, tables_dir), path)
    return read_time_range(spark, path, start, end)


def rewrite_replayed_batch(spark: SparkSession, tables_dir: str,
                           epoch: int = 1_767_571_200, replayed: tuple = (3, 10)) -> DataFrame:
    """Write day batches replay-safely, write some twice, read the table back.

    Batches are the messages of one broker-time day. Each write replaces the
    rows an earlier write of the same batch id left, so a retry after a
    failure leaves the table as if the batch was written once.
    """
    msgs = inputs.messages(spark, tables_dir)
    batch = F.floor((F.unix_micros(F.col("timestamp")) / 1e6 - epoch) / 86400).cast("bigint")
    keyed = msgs.withColumn("batch_id", batch)
    parsed = parse_messages(keyed, keep=("batch_id",))
    facts = enrich(accepted_air_quality(parsed), inputs.nodes(spark, tables_dir),
                   inputs.sensors(spark, tables_dir), carry=("batch_id",))
    path = scratch_path(spark, "replayed")
    # Every batch in one replay-safe write, then the retried ones again.
    write_batches_replay_safe(facts, path)
    for b in replayed:
        write_batch_replay_safe(facts.where(F.col("batch_id") == b).drop("batch_id"), path, b)
    return read_observations(spark, path, extra=("batch_id",))

