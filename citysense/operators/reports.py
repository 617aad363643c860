"""Report operators over decoded readings and observation facts.

All are grouped aggregates with map-side partial aggregation, so a node or
sensor holding a large share of the readings is combined inside each task
before the shuffle. Registries are joined after a size check for broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citysense.functions.time import epoch_seconds_exact, hour_start, utc_day
from citysense.functions.wire import air_quality_filter, round_reading
from citysense.operators.joins import broadcast_if_small


def _bounds(sensors: DataFrame) -> DataFrame:
    return broadcast_if_small(sensors.select("sensor_path", "hrf_min", "hrf_max"))


def within_bounds(value: F.Column, lo: F.Column, hi: F.Column) -> F.Column:
    """value in [lo, hi]; a NULL bound is open and a NULL value fails."""
    v = value.cast("double")
    return (value.isNotNull() & (lo.isNull() | (v >= lo.cast("double")))
            & (hi.isNull() | (v <= hi.cast("double"))))


def filter_valid_range(parsed: DataFrame, sensors: DataFrame) -> DataFrame:
    """Readings with a time whose value lies within their sensor's bounds."""
    r = parsed.where(F.col("ts").isNotNull())
    j = r.join(_bounds(sensors), "sensor_path", "left")
    return (j.where(within_bounds(F.col("value_hrf"), F.col("hrf_min"), F.col("hrf_max")))
            .select("partition", "offset", "sensor_path", "value_hrf"))


def out_of_range_counts(parsed: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per bounded registry path: values, values below min, values above max."""
    bounded = sensors.where(F.col("hrf_min").isNotNull() | F.col("hrf_max").isNotNull()) \
        .select("sensor_path", "hrf_min", "hrf_max")
    r = parsed.where(F.col("ts").isNotNull() & F.col("value_hrf").isNotNull()) \
        .select("sensor_path", F.col("value_hrf").cast("double").alias("v"))
    j = r.join(broadcast_if_small(bounded), "sensor_path", "inner")
    counts = j.groupBy("sensor_path").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count(F.when(F.col("v") < F.col("hrf_min").cast("double"), 1)).alias("n_below"),
        F.count(F.when(F.col("v") > F.col("hrf_max").cast("double"), 1)).alias("n_above"))
    return (bounded.select("sensor_path").join(counts, "sensor_path", "left")
            .select("sensor_path",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_values", "n_below", "n_above")]))


def dimension_coverage(facts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per UTC day of ts: rows, rows without node, without known sensor, without value."""
    known = broadcast_if_small(sensors.select("sensor_path").distinct()
                               .withColumn("known", F.lit(True)))
    j = facts.join(known, "sensor_path", "left")
    return (j.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("vsn").isNull(), 1)).alias("n_unknown_node"),
        F.count(F.when(F.col("known").isNull(), 1)).alias("n_unknown_sensor"),
        F.count(F.when(F.col("value_hrf").isNull(), 1)).alias("n_null_value")))


def sensor_path_inventory(parsed: DataFrame, sensors: DataFrame) -> DataFrame:
    """Every distinct path on the topic with volume, time range and status."""
    agg = (parsed.where(F.col("sensor_path").isNotNull()).groupBy("sensor_path")
           .agg(F.count(F.lit(1)).alias("n_messages"), F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts")))
    reg = broadcast_if_small(sensors.select("sensor_path").distinct()
                             .withColumn("in_registry", F.lit(True)))
    return (agg.join(reg, "sensor_path", "left")
            .select("sensor_path", "n_messages", "first_ts", "last_ts",
                    F.coalesce(F.col("in_registry"), F.lit(False)).alias("in_registry"),
                    air_quality_filter(F.col("sensor_path")).alias("air_quality")))


def vsn_collisions(nodes: DataFrame, parsed: DataFrame) -> DataFrame:
    """Public names held by two or more registry nodes, with their traffic."""
    shared = (nodes.where(F.col("vsn").isNotNull()).groupBy("vsn")
              .agg(F.count(F.lit(1)).alias("n_nodes"),
                   F.array_sort(F.collect_list("node_id")).alias("node_ids"))
              .where(F.col("n_nodes") >= 2))
    traffic = (parsed.join(broadcast_if_small(shared.select(F.col("vsn").alias("node_id"))),
                           "node_id", "left_semi")
               .groupBy("node_id").agg(F.count(F.lit(1)).alias("n_messages")))
    return (shared.join(traffic, shared["vsn"] == traffic["node_id"], "left")
            .select("vsn", "n_nodes", "node_ids",
                    F.coalesce(F.col("n_messages"), F.lit(0)).cast("bigint").alias("n_messages")))


def node_activity(parsed: DataFrame) -> DataFrame:
    """Per sending node: messages, first and last time, distinct paths."""
    return (parsed.where(F.col("ts").isNotNull()).groupBy("node_id")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"),
                 F.countDistinct("sensor_path").alias("n_paths")))


def daily_node_sensor_stats(parsed: DataFrame) -> DataFrame:
    """Per node as sent, air-quality path and UTC day: volume and value range."""
    r = (parsed.where(F.col("ts").isNotNull() & air_quality_filter(F.col("sensor_path")))
         .select("node_id", "sensor_path", utc_day(F.col("ts")).alias("day"),
                 round_reading(F.col("value_hrf")).alias("v")))
    return r.groupBy("node_id", "sensor_path", "day").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count("v").alias("n_values"),
        F.min("v").alias("min_value"), F.max("v").alias("max_value"),
        F.avg("v").alias("mean_value"))


def late_messages(parsed_with_time: DataFrame) -> DataFrame:
    """Per UTC day of ts: how late readings reached the broker."""
    r = (parsed_with_time.where(F.col("ts").isNotNull())
         .select(utc_day(F.col("ts")).alias("day"),
                 (epoch_seconds_exact(F.col("timestamp")) - F.col("ts")).alias("late")))
    return r.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("late") > 600, 1)).alias("n_late"),
        F.count(F.when(F.col("late") < 0, 1)).alias("n_early"),
        F.max("late").alias("max_lateness_s"))


def top_nodes(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest sending nodes; ties by node id."""
    counts = (parsed.where(F.col("ts").isNotNull() & F.col("node_id").isNotNull())
              .groupBy("node_id").agg(F.count(F.lit(1)).alias("n_messages")))
    top = counts.orderBy(F.col("n_messages").desc(), F.col("node_id")).limit(k)
    w = Window.orderBy(F.col("n_messages").desc(), F.col("node_id"))
    return top.select(F.row_number().over(w).alias("rank"), "node_id", "n_messages")


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payload byte strings held by two or more messages.

    Copies are combined inside each task before the one shuffle, so a payload
    repeated very often never lands in one task.
    """
    m = messages.where(F.col("value").isNotNull())
    g = (m.groupBy("value").agg(F.count(F.lit(1)).alias("copies"),
                               F.min("timestamp").alias("first_seen"),
                               F.max("timestamp").alias("last_seen"))
         .where(F.col("copies") >= 2))
    return g.select(F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
                    "copies", "first_seen", "last_seen")


def active_nodes_daily(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact message count and HyperLogLog distinct senders."""
    r = parsed.where(F.col("ts").isNotNull())
    return r.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.approx_count_distinct("node_id", rsd).alias("approx_nodes"))


def latest_per_sensor(facts: DataFrame) -> DataFrame:
    """Latest reading per (vsn, path): largest value at the greatest ts.

    Two partial aggregations: per (vsn, path, ts) count and largest value,
    then the greatest ts per (vsn, path) by struct ordering.
    """
    per_ts = (facts.where(F.col("vsn").isNotNull())
              .groupBy("vsn", "sensor_path", "ts")
              .agg(F.max("value_hrf").alias("v"), F.count(F.lit(1)).alias("n"),
                   F.max("hrf_unit").alias("unit")))
    best = per_ts.groupBy("vsn", "sensor_path").agg(
        F.max(F.struct("ts", "v", "n", "unit")).alias("b"))
    return best.select("vsn", "sensor_path", F.col("b.ts").alias("ts"),
                       F.col("b.v").alias("value_hrf"), F.col("b.unit").alias("hrf_unit"),
                       F.col("b.n").alias("n_at_latest"))


def _value_stats(values: F.Column):
    return [F.count(F.lit(1)).alias("n_rows"), F.count(values).alias("n_values"),
            F.avg(values).alias("avg_value"), F.min(values).alias("min_value"),
            F.max(values).alias("max_value")]


def area_hourly(facts: DataFrame) -> DataFrame:
    """Hourly statistics per community area and sensor."""
    r = facts.where(F.col("community_area").isNotNull())
    return r.groupBy("community_area", "sensor_path",
                     hour_start(F.col("ts")).alias("hour_start")).agg(
        *_value_stats(F.col("value_hrf")))


def cell_hourly(facts: DataFrame) -> DataFrame:
    """Hourly statistics per 0.01 degree cell (rounded lat, lon) and sensor."""
    r = facts.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return r.groupBy("lat", "lon", "sensor_path",
                     hour_start(F.col("ts")).alias("hour_start")).agg(
        *_value_stats(F.col("value_hrf")))


def paired_readings(parsed: DataFrame, nodes: DataFrame, path: str,
                    require_area: bool = False, require_location: bool = False) -> DataFrame:
    """Rounded readings of one exact path, paired with each registry node of
    the same public name (inner join)."""
    dim = nodes.where(F.col("vsn").isNotNull())
    if require_area:
        dim = dim.where(F.col("community_area").isNotNull())
    if require_location:
        dim = dim.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    dim = broadcast_if_small(dim.select(
        "vsn", "community_area",
        F.round(F.col("lat"), 2).cast("double").alias("lat"),
        F.round(F.col("lon"), 2).cast("double").alias("lon")))
    r = (parsed.where((F.col("sensor_path") == path) & F.col("ts").isNotNull())
         .select("ts", "node_id", round_reading(F.col("value_hrf")).alias("v"))
         .where(F.col("v").isNotNull()))
    return r.join(dim, r["node_id"] == dim["vsn"], "inner").drop("node_id")


def heat_island_anomaly(paired: DataFrame) -> DataFrame:
    """Area hourly mean temperature against the city mean of the same hour."""
    h = paired.withColumn("hour_start", hour_start(F.col("ts")))
    area = h.groupBy("community_area", "hour_start").agg(
        F.avg("v").alias("area_mean"), F.count(F.lit(1)).alias("n_values"))
    city = h.groupBy("hour_start").agg(F.avg("v").alias("city_mean"))
    return (area.join(city, "hour_start")
            .select("community_area", "hour_start", "area_mean", "city_mean",
                    (F.col("area_mean") - F.col("city_mean")).alias("anomaly"), "n_values"))


def loudest_cells(paired: DataFrame, k: int = 5) -> DataFrame:
    """Top k cells by mean level for each hour."""
    cells = (paired.groupBy(hour_start(F.col("ts")).alias("hour_start"), "lat", "lon")
             .agg(F.avg("v").alias("mean_db"), F.count(F.lit(1)).alias("n_values")))
    w = Window.partitionBy("hour_start").orderBy(F.col("mean_db").desc(), "lat", "lon")
    ranked = cells.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("hour_start", "rank", "lat", "lon", "mean_db", "n_values")


def pm_quantiles_by_area(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily PM2.5 percentiles per area (rank error ~ n/accuracy)."""
    r = facts.where((F.col("sensor_path") == "alphasense.opc_n2.pm2_5")
                    & F.col("community_area").isNotNull() & F.col("value_hrf").isNotNull())
    q = F.percentile_approx("value_hrf", [0.5, 0.9, 0.99], accuracy)
    g = r.groupBy("community_area", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("community_area", "day", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def pm25_forecast(facts: DataFrame, weights=(0.5, 0.3, 0.2)) -> DataFrame:
    """Next-hour PM2.5 per area from the last three hourly means.

    For every area and hour with readings, the forecast for the next hour is
    a weighted mean of that hour's mean and the two hours before it (weights
    renormalised over the hours present). ``actual_next`` is the mean
    observed in the forecast hour when there is one, so accuracy can be
    measured on held-out hours.
    """
    r = facts.where((F.col("sensor_path") == "alphasense.opc_n2.pm2_5")
                    & F.col("community_area").isNotNull() & F.col("value_hrf").isNotNull())
    hourly = r.groupBy("community_area", hour_start(F.col("ts")).alias("hour_start")).agg(
        F.avg("value_hrf").alias("mean_pm25"), F.count(F.lit(1)).alias("n_values"))
    lagged = hourly.alias("h")
    for i in range(1, len(weights)):
        prev = hourly.select("community_area",
                             (F.col("hour_start") + 3600 * i).alias("hour_start"),
                             F.col("mean_pm25").alias(f"m{i}"))
        lagged = lagged.join(prev, ["community_area", "hour_start"], "left")
    num = F.col("mean_pm25") * weights[0]
    den = F.lit(weights[0])
    for i in range(1, len(weights)):
        num = num + F.coalesce(F.col(f"m{i}") * weights[i], F.lit(0.0))
        den = den + F.when(F.col(f"m{i}").isNotNull(), F.lit(weights[i])).otherwise(0.0)
    nxt = hourly.select("community_area",
                        (F.col("hour_start") - 3600).alias("hour_start"),
                        F.col("mean_pm25").alias("actual_next"))
    out = lagged.join(nxt, ["community_area", "hour_start"], "left")
    hours_used = F.lit(1)
    for i in range(1, len(weights)):
        hours_used = hours_used + F.when(F.col(f"m{i}").isNotNull(), 1).otherwise(0)
    return out.select(
        "community_area", (F.col("hour_start") + 3600).alias("forecast_hour_start"),
        (num / den).alias("forecast_pm25"), hours_used.alias("hours_used"),
        F.col("mean_pm25").alias("last_hour_mean"), "actual_next",
        F.abs(num / den - F.col("actual_next")).alias("abs_error"))
