"""Statistics over the archive readings: sessions, stuck runs, robust spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citysense.functions.time import parse_digest_time
from citysense.operators.digest import reading_value, sensor_path_of, typed_readings
from citysense.operators.joins import broadcast_if_small
from citysense.operators.sequence import (
    weighted_group_median, with_global_position, with_segment_ids,
)
from citysense.operators.spatial import nearest_peers
from citysense.session import cut_lineage
from citysense.sources.digest import READING_COLUMNS

# Ordered work is split per key and hour; hours are stitched together through
# a per-hour summary, so even a very busy node-day spreads over many tasks.
BUCKET_S = 3600


def publishing_order() -> list[Column]:
    """Time (unparsable last), then the text columns in binary order, NULL first."""
    return [parse_digest_time(F.col("timestamp")).asc_nulls_last(), *[F.col(c).asc_nulls_first() for c in READING_COLUMNS]]


def sorted_export(raw: DataFrame) -> DataFrame:
    """Every reading with its 1-based position in publishing order."""
    return with_global_position(raw.select(*READING_COLUMNS), publishing_order(), "seq")


def reporting_sessions(raw: DataFrame, max_gap_s: int = 1800) -> DataFrame:
    """Sessions per node: a gap of more than ``max_gap_s`` starts a new one.

    Repeated times are counted first, so sessions are built over distinct
    (node, time) pairs; node-hours are the unit of parallelism.
    """
    t = F.unix_seconds(parse_digest_time(F.col("timestamp")))
    times = (raw.select("node_id", t.alias("t")).where(F.col("t").isNotNull())
             .groupBy("node_id", "t").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("bucket", F.floor(F.col("t") / BUCKET_S)))
    numbered = with_segment_ids(times, ["node_id"], ["t"], "bucket", ["t"],
                                lambda p, c: c["t"] - p["t"] > max_gap_s, "session")
    s = numbered.groupBy("node_id", "session").agg(
        F.min("t").alias("a"), F.max("t").alias("b"), F.sum("n").alias("n_readings"))
    return s.select("node_id", F.timestamp_seconds("a").alias("session_start"),
                    F.timestamp_seconds("b").alias("session_end"),
                    F.col("n_readings").cast("bigint").alias("n_readings"))


def stuck_runs(raw: DataFrame, min_length: int = 10) -> DataFrame:
    """Maximal runs of identical value text per sensor of a node."""
    keys = ["node_id", "subsystem", "sensor", "parameter"]
    rows = (raw.distinct()
            .withColumn("t", F.unix_seconds(parse_digest_time(F.col("timestamp"))))
            .where(F.col("t").isNotNull() & (F.col("value_hrf") != "NA")
                   & ~F.coalesce(F.col("parameter") == "id", F.lit(False)))
            .select(*keys, "t", "value_hrf")
            .withColumn("bucket", F.floor(F.col("t") / BUCKET_S)))
    order = ["t", "value_hrf"]
    numbered = with_segment_ids(rows, keys, order, "bucket", ["value_hrf"],
                                lambda p, c: p["value_hrf"] != c["value_hrf"], "run")
    runs = numbered.groupBy(*keys, "run").agg(
        F.first("value_hrf").alias("value_hrf"), F.min("t").alias("a"), F.max("t").alias("b"),
        F.count(F.lit(1)).alias("run_length"))
    return (runs.where(F.col("run_length") >= min_length)
            .select("node_id",
                    sensor_path_of(F.col("subsystem"), F.col("sensor"), F.col("parameter"))
                    .alias("sensor_path"),
                    "value_hrf", F.timestamp_seconds("a").alias("run_start"),
                    F.timestamp_seconds("b").alias("run_end"), "run_length"))


def robust_spread(raw: DataFrame, k: float = 5.0) -> DataFrame:
    """Exact median, median absolute deviation and outlier count per path.

    The archive is read once: every statistic here is a function of how
    often each value occurs per path, so the raw rows are reduced to
    (path, value, count) first (combined inside each task) and kept in the
    shared checkpoint folder for the three passes that follow.
    """
    vals = (raw.select(sensor_path_of(F.col("subsystem"), F.col("sensor"), F.col("parameter"))
                       .alias("sensor_path"),
                       reading_value(F.col("value_hrf"), F.col("parameter"), as_float=False)
                       .alias("x"))
            .where(F.col("sensor_path").isNotNull() & F.col("x").isNotNull()))
    counts = cut_lineage(vals.groupBy("sensor_path", "x").agg(F.count(F.lit(1)).alias("w")))
    med = weighted_group_median(counts, "sensor_path", "x", "w", "median")
    dev = (counts.join(broadcast_if_small(med.select("sensor_path", "median")), "sensor_path")
           .select("sensor_path", F.abs(F.col("x") - F.col("median")).alias("d"), "w")
           .groupBy("sensor_path", "d").agg(F.sum("w").alias("w")))
    mad = weighted_group_median(dev, "sensor_path", "d", "w", "mad").select("sensor_path", "mad")
    out = (dev.join(broadcast_if_small(mad), "sensor_path")
           .groupBy("sensor_path")
           .agg(F.sum(F.when(F.col("d") > F.lit(k) * F.col("mad"), F.col("w")).otherwise(0))
                .alias("n_outliers")))
    return (med.join(mad, "sensor_path").join(out, "sensor_path")
            .select("sensor_path", F.col("n").cast("bigint").alias("n"), "median", "mad",
                    F.col("n_outliers").cast("bigint").alias("n_outliers")))


def silences(raw: DataFrame) -> DataFrame:
    """Times between the sessions of each node, longest first, with the node's covered share of
    the archive and its rank: the node that covers least comes first."""
    sessions = cut_lineage(reporting_sessions(raw).select("node_id", "session_start", "session_end"))
    archive_end = sessions.agg(F.max(F.unix_seconds("session_end")).alias("archive_end"))
    of_node = Window.partitionBy("node_id").orderBy("session_start")
    gaps = sessions.select("node_id", F.col("session_end").alias("silence_start"), F.lead("session_start").over(of_node).alias("silence_end")).where("silence_end is not null")
    gaps = gaps.withColumn("silence_s", F.unix_seconds("silence_end") - F.unix_seconds("silence_start"))
    longest = gaps.groupBy("node_id").agg(F.max("silence_s").alias("longest"))
    start, end = F.unix_seconds("session_start"), F.unix_seconds("session_end")
    covered = sessions.groupBy("node_id").agg(F.sum(end - start).alias("covered"), F.min(start).alias("first")).crossJoin(F.broadcast(archive_end))
    nodes = covered.join(longest, "node_id", "left").select(
        "node_id", F.try_divide("covered", F.col("archive_end") - F.col("first")).alias("covered_share"), F.coalesce("longest", F.lit(0)).alias("longest"))
    ranked = with_global_position(nodes, [F.col("covered_share").asc_nulls_last(), F.col("longest").desc(), F.col("node_id").asc()], "node_rank")
    rank = F.row_number().over(Window.partitionBy("node_id").orderBy(F.desc("silence_s"), "silence_start"))
    return ranked.join(gaps.withColumn("silence_rank", rank), "node_id", "left").select(
        "node_id", F.coalesce("silence_rank", F.lit(0)).alias("silence_rank"), "silence_start", "silence_end", "silence_s", "covered_share", F.col("node_rank").cast("int").alias("node_rank"))


#: The sensors compared by `calibrate_particle_sensors`.
PLANTOWER_PM25, ALPHASENSE_PM25 = "plantower.pmx70.pm2_5_atm", "alphasense.opc_n2.pm2_5"


def calibrate_particle_sensors(raw: DataFrame, x_path: str = PLANTOWER_PM25, y_path: str = ALPHASENSE_PM25) -> DataFrame:
    """The line that converts one sensor's daily means to another's, per node that has both.

    Sums of a few numbers give each mean and each line, so tasks merge them in any order. Fewer
    than 3 days, or x values that are all equal, give no line; equal y values give no r2."""
    path = sensor_path_of(F.col("subsystem"), F.col("sensor"), F.col("parameter"))
    values = raw.select("node_id", F.to_date(parse_digest_time(F.col("timestamp"))).alias("day"), path.alias("path"), reading_value(F.col("value_hrf"), F.col("parameter"), as_float=False).alias("value"))
    values = values.where(F.col("path").isin(x_path, y_path) & F.col("day").isNotNull() & F.col("value").isNotNull())
    pairs = values.groupBy("node_id", "day").agg(*[F.avg(F.when(F.col("path") == p, F.col("value"))).alias(c) for c, p in (("x", x_path), ("y", y_path))]).where("x is not null and y is not null")
    fitted = (F.count("*") >= 3) & (F.min("x") < F.max("x"))
    return pairs.groupBy("node_id").agg(
        F.count("*").alias("n_days"), F.when(fitted, F.regr_slope("y", "x")).alias("slope"), F.when(fitted, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(fitted & (F.min("y") < F.max("y")), F.regr_r2("y", "x")).alias("r2"))


#: Nodes that a node is compared with, and the size below which a bias or slope is only rounding.
NEIGHBOURS = 5
LEAST_DRIFT = 1e-9


def sensor_drift(raw: DataFrame, nodes: DataFrame) -> DataFrame:
    """How far each sensor's daily means lie from those of the same sensor on neighbouring nodes.

    ``bias`` is the mean difference from the median of the neighbours that report on a day, and
    ``drift_per_day`` the slope of its least-squares line, NULL with fewer than three days. Readings
    are reduced to daily means first, so only those are joined with the neighbours."""
    places = nodes.where("lat is not null and lon is not null").select("node_id", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"))
    values = typed_readings(raw).where("ts is not null and sensor_path is not null and value is not null")
    day = F.floor(F.col("ts") / 86400).alias("day")
    means = values.groupBy("node_id", "sensor_path", day).agg(F.avg("value").alias("mean"))
    means = cut_lineage(means.join(broadcast_if_small(places.select("node_id")), "node_id", "left_semi"))
    located = means.select("sensor_path", "node_id").distinct().join(broadcast_if_small(places), "node_id")
    peers = nearest_peers(located, "sensor_path", NEIGHBOURS)
    theirs = means.select("sensor_path", F.col("node_id").alias("peer_id"), "day", F.col("mean").alias("peer_mean"))
    usual = peers.join(theirs, ["sensor_path", "peer_id"]).groupBy("sensor_path", "node_id", "day").agg(F.median("peer_mean").alias("usual"))
    apart = means.join(usual, ["sensor_path", "node_id", "day"]).withColumn("apart", F.col("mean") - F.col("usual"))
    slope = F.when(F.count("*") >= 3, F.regr_slope("apart", F.col("day").cast("double")))
    whole = lambda c: F.when(F.abs(c) < LEAST_DRIFT, 0.0).otherwise(c)
    return apart.groupBy("node_id", "sensor_path").agg(F.count("*").alias("n_days"), F.avg("apart").alias("bias"), slope.alias("drift_per_day")).select(
        "node_id", "sensor_path", "n_days", whole(F.col("bias")).alias("bias"), whole(F.col("drift_per_day")).alias("drift_per_day"))
