"""The enrichment chain: decode, filter, round and join broker readings.

``parse_messages`` -> ``air_quality_readings`` -> ``enrich`` turns raw topic
rows into observation facts ``ts, vsn, sensor_path, value_hrf, hrf_unit,
lat, lon, community_area``. Readings without a usable time go to a rejects
side output instead of failing the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysense.functions.wire import (
    WIRE_FIELDS, air_quality_filter, decode_payload, first_occurrence, float_from_text,
    json_ready, key_repeated, parse_wire_json, round_coordinate, round_reading, ts_from_text,
)
from citysense.operators.joins import broadcast_if_small, left_join_dimension
from citysense.settings import AIR_QUALITY_PATTERNS, OBSERVATION_COLUMNS


def decode_messages(messages: DataFrame, keep: tuple = ("partition", "offset"),
                    payload: bool = False) -> DataFrame:
    """Field texts of each message: ``keep`` columns, optionally ``payload``
    (the decoded text), then ``ts_text, node_id, sensor_path, value_text``.

    Each step is its own projection over named columns, so the payload is
    decoded once and parsed once per row. The fields leave through a
    one-row ``inline`` generator: filters on them (a required ``ts``, a path
    pattern) then stay above the decoding instead of being pushed into the
    scan, where each would repeat the whole parse.
    """
    keep = tuple(keep)
    text = messages.select(*keep, decode_payload(F.col("value")).alias("_text"))
    ready = text.select(*keep, "_text", json_ready(F.col("_text")).alias("_jt"))
    parsed = ready.select(*keep, "_text", "_jt", parse_wire_json(F.col("_jt")).alias("_j"),
                          key_repeated(F.col("_jt")).alias("_dup"))
    fields = [first_occurrence(F.col("_jt"), F.col("_j"), F.col("_dup"), k) for k in WIRE_FIELDS]
    row = F.struct(*[F.col(c) for c in keep],
                   *([F.col("_text").alias("payload")] if payload else []),
                   fields[0].alias("ts_text"), fields[1].alias("node_id"),
                   fields[2].alias("sensor_path"), fields[3].alias("value_text"))
    return parsed.select(F.inline(F.array(row)))


def typed_fields(decoded: DataFrame) -> DataFrame:
    """Typed reading fields from ``decode_messages`` output."""
    rest = [c for c in decoded.columns if c not in ("ts_text", "value_text")]
    return decoded.select(*[c for c in rest if c not in ("node_id", "sensor_path")],
                          ts_from_text(F.col("ts_text")).alias("ts"), "node_id", "sensor_path",
                          float_from_text(F.col("value_text")).alias("value_hrf"))


def parse_messages(messages: DataFrame, keep: tuple = ("partition", "offset")) -> DataFrame:
    """Typed reading fields of each message; bad input gives NULL fields.

    Columns: ``keep`` columns, then ``ts bigint, node_id string,
    sensor_path string, value_hrf float``.
    """
    return typed_fields(decode_messages(messages, keep))


def air_quality_readings(parsed: DataFrame, patterns=AIR_QUALITY_PATTERNS) -> DataFrame:
    """Readings whose path matches an air-quality LIKE pattern."""
    return parsed.where(air_quality_filter(F.col("sensor_path"), patterns))


def required_fields_ok() -> F.Column:
    """The fact table requires ``ts`` and ``sensor_path``."""
    return F.col("ts").isNotNull() & F.col("sensor_path").isNotNull()


def split_required(readings: DataFrame) -> DataFrame:
    """Flag each reading as accepted (required fields present) or not."""
    return readings.withColumn("accepted", required_fields_ok())


def rejects_of(readings: DataFrame) -> DataFrame:
    """Rejects side output of filtered readings that carry ``payload``."""
    return (readings.where(F.col("ts").isNull())
            .select("partition", "offset", "payload", "sensor_path",
                    F.lit("ts_missing").alias("reason")))


def rejected_readings(messages: DataFrame, patterns=AIR_QUALITY_PATTERNS) -> DataFrame:
    """Air-quality messages that lack a usable time, with their payload."""
    decoded = typed_fields(decode_messages(messages, ("partition", "offset"), payload=True))
    return rejects_of(air_quality_readings(decoded, patterns))


def node_dimension(nodes: DataFrame) -> DataFrame:
    """Node location keyed by public name; coordinates on a 0.01 degree grid.

    Rounding happens here, on the small side, before the join.
    """
    return nodes.select("vsn", round_coordinate(F.col("lat")).alias("lat"),
                        round_coordinate(F.col("lon")).alias("lon"), "community_area")


def sensor_dimension(sensors: DataFrame) -> DataFrame:
    return sensors.select("sensor_path", "hrf_unit")


def enrich(readings: DataFrame, nodes: DataFrame, sensors: DataFrame,
           broadcast_dims: bool = True, carry: tuple = ()) -> DataFrame:
    """Round readings and add node location and sensor unit.

    ``readings`` has ``ts, node_id, sensor_path, value_hrf`` (float). Each
    reading yields one row per node whose ``vsn`` equals its ``node_id``
    (a reused name multiplies it) or one row with NULL node columns. Both
    dimensions are static and usually small: they are broadcast after a size check
    and the fact side isn't shuffled. For a larger node registry, nodes that send a
    large share of the readings are spread over several tasks. ``carry`` columns pass through.
    """
    node_dim = node_dimension(nodes)
    sensor_dim = sensor_dimension(sensors)
    if broadcast_dims:
        sensor_dim = broadcast_if_small(sensor_dim)
    r = readings.select(*carry, "ts", "node_id", "sensor_path",
                        round_reading(F.col("value_hrf")).alias("value_hrf"))
    located = (left_join_dimension(r, "node_id", node_dim, "vsn") if broadcast_dims
               else r.join(node_dim, r["node_id"] == node_dim["vsn"], "left"))
    joined = located.join(sensor_dim, "sensor_path", "left")
    return joined.select(*OBSERVATION_COLUMNS, *carry)


def accepted_air_quality(parsed: DataFrame, patterns=AIR_QUALITY_PATTERNS) -> DataFrame:
    """Filtered readings that satisfy the required-column rule."""
    return air_quality_readings(parsed, patterns).where(required_fields_ok())


def enrich_messages(messages: DataFrame, nodes: DataFrame, sensors: DataFrame,
                    patterns=AIR_QUALITY_PATTERNS, broadcast_dims: bool = True) -> DataFrame:
    """Topic rows straight to observation facts (accepted rows only)."""
    parsed = parse_messages(messages, keep=())
    return enrich(accepted_air_quality(parsed, patterns), nodes, sensors, broadcast_dims)
