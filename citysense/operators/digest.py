"""Digest operators: publishing rules, backfill, capability checks, audits.

A digest reading is published when its node is listed for the project and
the node was installed at the reading's time. Node periods live in the small
node table; they are resolved there into non-overlapping intervals, each
carrying the public name (VSN) that applies, so every reading matches at
most one interval: an equi-join on ``node_id`` with a range condition,
broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citysense.functions.time import parse_digest_time
from citysense.functions.wire import plain_double_from_text, plain_float_from_text
from citysense.operators.joins import broadcast_if_small
from citysense.session import cut_lineage
from citysense.settings import CHUNK_WIDTH, DIGEST_MISSING, OBSERVATION_COLUMNS

FAR_FUTURE = "9999-12-31 00:00:00"


def sensor_path_of(subsystem: F.Column, sensor: F.Column, parameter: F.Column) -> F.Column:
    """``subsystem.sensor.parameter``; NULL when any part is NULL."""
    return F.concat(subsystem, F.lit("."), sensor, F.lit("."), parameter)


def reading_value(value_hrf: F.Column, parameter: F.Column, as_float: bool = True) -> F.Column:
    """Numeric value of a digest reading: a plain decimal number (32-bit or
    double); NULL for NA, for board ids and for any other text."""
    conv = plain_float_from_text(value_hrf) if as_float else plain_double_from_text(value_hrf)
    return F.when((value_hrf != DIGEST_MISSING) & ~F.coalesce(parameter == "id", F.lit(False)),
                  conv)


def typed_readings(raw: DataFrame) -> DataFrame:
    """Digest readings with parsed time, epoch seconds, path, value and chunk."""
    t = parse_digest_time(F.col("timestamp"))
    ts = F.unix_seconds(t)
    return raw.select(
        ts.alias("ts"), "node_id", "subsystem", "sensor", "parameter",
        sensor_path_of(F.col("subsystem"), F.col("sensor"), F.col("parameter")).alias("sensor_path"),
        "value_raw", "value_hrf",
        reading_value(F.col("value_hrf"), F.col("parameter"), as_float=False).alias("value"),
        F.floor(ts / F.lit(CHUNK_WIDTH)).cast("bigint").alias("chunk"))


def node_periods(nodes: DataFrame, project: str) -> DataFrame:
    """Installation periods of the project's nodes: ``[start, end)``.

    ``nodes`` is typed (see ``typed_nodes``). Rows with an unparsable start
    cover nothing; an empty or unparsable end is open.
    """
    return (nodes.where((F.col("project_id") == project) & F.col("node_id").isNotNull()
                        & F.col("start_timestamp").isNotNull())
            .select("node_id", "vsn", F.col("start_timestamp").alias("p_start"),
                    F.coalesce(F.col("end_timestamp"),
                               F.to_timestamp(F.lit(FAR_FUTURE))).alias("p_end")))


def resolved_intervals(periods: DataFrame) -> DataFrame:
    """Non-overlapping intervals per node with the VSN that applies in each.

    Boundaries are all period starts and ends of a node; in each elementary
    interval the covering period with the latest start wins, ties to the
    smallest VSN. Work happens on the node table only.
    """
    points = (periods.select("node_id", F.col("p_start").alias("b"))
              .union(periods.select("node_id", F.col("p_end").alias("b"))).distinct())
    w = Window.partitionBy("node_id").orderBy("b")
    elem = (points.withColumn("b_next", F.lead("b").over(w))
            .where(F.col("b_next").isNotNull()))
    cover = elem.join(periods, "node_id").where(
        (F.col("p_start") <= F.col("b")) & (F.col("p_end") >= F.col("b_next")))
    pick = Window.partitionBy("node_id", "b").orderBy(F.col("p_start").desc(),
                                                      F.col("vsn").asc_nulls_first(),
                                                      F.col("p_end").asc())
    return (cover.withColumn("r", F.row_number().over(pick)).where(F.col("r") == 1)
            .select("node_id", F.col("b").alias("i_start"), F.col("b_next").alias("i_end"),
                    "vsn"))


def listed_nodes(nodes: DataFrame, project: str) -> DataFrame:
    """Node ids the project's node list names (the publishing whitelist)."""
    return (nodes.where((F.col("project_id") == project) & F.col("node_id").isNotNull())
            .select("node_id").distinct())


def join_whitelist(readings: DataFrame, nodes: DataFrame, project: str) -> DataFrame:
    """Readings whose node is on the project's list (semi join, no copies)."""
    return readings.join(broadcast_if_small(listed_nodes(nodes, project)), "node_id", "left_semi")


def join_commissioning_period(readings: DataFrame, nodes: DataFrame, project: str,
                              time_col: str = "t") -> DataFrame:
    """Readings taken while some row of their node was installed, with the
    VSN that applies at that time (``nodes`` typed, see ``typed_nodes``)."""
    iv = resolved_intervals(node_periods(nodes, project))
    return attach_period(readings, iv, time_col).where(F.col("vsn").isNotNull())


def attach_period(readings: DataFrame, intervals: DataFrame, time_col: str = "t") -> DataFrame:
    """Left-join each reading to the one interval that covers its time."""
    iv = broadcast_if_small(intervals.withColumnRenamed("node_id", "iv_node"))
    cond = ((readings["node_id"] == iv["iv_node"]) & (F.col(time_col) >= iv["i_start"])
            & (F.col(time_col) < iv["i_end"]))
    return readings.join(iv, cond, "left").drop("iv_node", "i_start", "i_end")


def published_readings(raw: DataFrame, nodes: DataFrame, project: str) -> DataFrame:
    """Readings that meet the publishing rules, with the VSN that applies."""
    r = raw.withColumn("t", parse_digest_time(F.col("timestamp"))).where(F.col("t").isNotNull())
    return join_commissioning_period(join_whitelist(r, nodes, project), nodes, project)


def backfill_readings(raw: DataFrame, nodes: DataFrame, project: str) -> DataFrame:
    """Published digest readings in the wire reading shape
    ``ts, node_id (the VSN), sensor_path, value_hrf (float)``."""
    p = published_readings(raw, nodes, project)
    return p.select(
        F.unix_seconds(F.col("t")).alias("ts"), F.col("vsn").alias("node_id"),
        sensor_path_of(F.col("subsystem"), F.col("sensor"), F.col("parameter")).alias("sensor_path"),
        reading_value(F.col("value_hrf"), F.col("parameter")).alias("value_hrf"))


PUBLICATION_STATUSES = ("unparsed_time", "unlisted_node", "outside_period", "published")


def publication_status(raw: DataFrame, nodes: DataFrame, project: str) -> DataFrame:
    """Count digest readings by the first publishing rule they fail."""
    listed = broadcast_if_small(
        listed_nodes(nodes, project).select(F.col("node_id").alias("l_node"))
        .withColumn("listed", F.lit(True)))
    iv = resolved_intervals(node_periods(nodes, project))
    r = raw.select("node_id", parse_digest_time(F.col("timestamp")).alias("t"))
    r = r.join(listed, r["node_id"] == listed["l_node"], "left").drop("l_node")
    r = attach_period(r, iv)
    status = (F.when(F.col("t").isNull(), "unparsed_time")
              .when(F.col("listed").isNull(), "unlisted_node")
              .when(F.col("vsn").isNull(), "outside_period")
              .otherwise("published"))
    counts = r.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n_rows"))
    spark = raw.sparkSession
    every = spark.createDataFrame([(s,) for s in PUBLICATION_STATUSES], "status string")
    return (every.join(counts, "status", "left")
            .select("status", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")))


def capability_flags(description: F.Column) -> list:
    """has_c, has_a, has_p: upper-case letter inside any [...] group."""
    groups = F.array_join(F.regexp_extract_all(description, F.lit(r"\[([^\[\]]*)\]"), 1), "|")
    groups = F.coalesce(groups, F.lit(""))
    return [groups.contains(letter).alias(f"has_{letter.lower()}") for letter in ("C", "A", "P")]


def node_capabilities(raw_nodes: DataFrame) -> DataFrame:
    return raw_nodes.select("node_id", "vsn", "start_timestamp", "description",
                            *capability_flags(F.col("description")))


def capability_mismatch(raw_nodes: DataFrame, raw: DataFrame) -> DataFrame:
    """Nodes whose declared equipment disagrees with the subsystems they report."""
    w = Window.partitionBy("node_id").orderBy(
        parse_digest_time(F.col("start_timestamp")).desc_nulls_last(),
        F.col("vsn").asc_nulls_first(), F.col("description").asc_nulls_first())
    latest = (raw_nodes.where(F.col("node_id").isNotNull())
              .withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
              .select("node_id", *capability_flags(F.col("description"))))
    seen = raw.groupBy("node_id").agg(
        *[F.max(F.col("subsystem") == s).alias(f"seen_{s[0]}")
          for s in ("chemsense", "alphasense", "plantower")])
    j = latest.join(seen, "node_id", "left")
    cols = [F.coalesce(F.col(f"seen_{c}"), F.lit(False)).alias(f"seen_{c}") for c in "cap"]
    out = j.select("node_id", "has_c", "has_a", "has_p", *cols)
    return out.where((F.col("has_c") != F.col("seen_c")) | (F.col("has_a") != F.col("seen_a"))
                     | (F.col("has_p") != F.col("seen_p")))


def window_audit(raw: DataFrame, start, end) -> DataFrame:
    """Readings before, inside and after a closed time window, and unparsed."""
    t = parse_digest_time(F.col("timestamp"))
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    return raw.select(t.alias("t")).agg(
        F.count(F.when(F.col("t") < s, 1)).alias("n_before"),
        F.count(F.when((F.col("t") >= s) & (F.col("t") <= e), 1)).alias("n_inside"),
        F.count(F.when(F.col("t") > e, 1)).alias("n_after"),
        F.count(F.when(F.col("t").isNull(), 1)).alias("n_unparsed"))


def merge_histories(archive: DataFrame, stream: DataFrame) -> DataFrame:
    """Observations of both inputs without counting a measurement twice, with their ``source``.

    A measurement is what one node's sensor told at one time (vsn, sensor_path, ts). The archive's
    version replaces the stream's, whatever the values; equal rows count once. Rows of unknown nodes
    can't be matched, so all of them are kept."""
    named = F.col("vsn").isNotNull()
    both = cut_lineage(archive.select(*OBSERVATION_COLUMNS, F.lit("archive").alias("source"))
                       .unionByName(stream.select(*OBSERVATION_COLUMNS, F.lit("stream").alias("source"))))
    known = both.where(named).distinct()
    archived = F.col("source") == "archive"
    measured = known.where(archived).select("vsn", "sensor_path", "ts").distinct()
    added = known.where(~archived).join(measured, ["vsn", "sensor_path", "ts"], "left_anti")
    return known.where(archived).unionByName(added).unionByName(both.where(~named))
