import collections

import brute
from pyspark.sql import functions as F
from tables import rows, topic_rows

from citysense.operators.joins import busy_keys, left_join_dimension
from citysense.plans import observations as O
from citysense.settings import BROADCAST_MAX_ROWS_SETTING


def _expected(tables_dir):
    msgs = [r["value"] for r in topic_rows(tables_dir)]
    nodes = [(r["vsn"], r["lat"], r["lon"], r["community_area"])
             for r in rows(tables_dir, "node_registry")]
    sensors = {r["sensor_path"]: r["hrf_unit"] for r in rows(tables_dir, "sensor_registry")}
    return collections.Counter(brute.enrich_rows(msgs, nodes, sensors))


def test_flagship_matches_plain_python_on_dirty_tables(spark, odd):
    got = collections.Counter(tuple(r) for r in O.enrich_observations(spark, odd).collect())
    assert got == _expected(odd)


def test_flagship_matches_plain_python_small(spark, small):
    got = collections.Counter(tuple(r) for r in O.enriched_rows(spark, small).collect())
    assert got == _expected(small)


def test_accepted_plus_rejected_equal_filtered(spark, odd):
    split = O.split_required_fields(spark, odd)
    rejects = O.quarantine_rejected_messages(spark, odd)
    n_filtered = split.count()
    n_acc = split.where("accepted").count()
    assert n_acc + split.where("not accepted").count() == n_filtered
    # Every NULL-ts reject is a non-accepted row; a NULL path is never filtered in.
    assert rejects.count() == split.where("not accepted").count()
    keys = {(r.partition, r.offset) for r in rejects.collect()}
    assert keys == {(r.partition, r.offset) for r in split.where("not accepted").collect()}


def test_raw_insert_keeps_unrounded_value(spark, odd):
    raw = O.insert_raw_observations(spark, odd)
    expected = collections.Counter()
    for r in topic_rows(odd):
        ts, node, path, val = brute.parse_payload(r["value"])
        if ts is None or path is None:
            continue
        expected[(ts, node, path, None if val is None else float(val))] += 1
    got = collections.Counter((r.ts, r.vsn, r.sensor_path, r.value_hrf) for r in raw.collect())
    assert got == expected
    assert raw.where(F.col("lat").isNotNull() | F.col("hrf_unit").isNotNull()).count() == 0


def test_flagship_plan_broadcasts_and_stays_in_jvm(spark, small):
    plan = O.enriched_rows(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,obs-stream)]" in plan


def test_busy_node_is_spread_over_tasks(spark):
    # Readings and nodes made up for the test: one node sends a third of the rows.
    rows = spark.createDataFrame([("busy" if i % 3 == 0 else f"n{i}", i) for i in range(6000)] + [(None, -1)], "node_id string, i int")
    nodes = spark.createDataFrame([(f"n{i}", i) for i in range(3000)] + [("busy", 1), ("busy", 2), (None, 3)], "vsn string, at int")
    plain = rows.join(nodes, rows["node_id"] == nodes["vsn"], "left")
    spark.conf.set(BROADCAST_MAX_ROWS_SETTING, "100")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert busy_keys(rows, "node_id") == ["busy"]
        joined = left_join_dimension(rows, "node_id", nodes, "vsn")
        assert joined.columns == plain.columns
        assert collections.Counter(map(tuple, joined.collect())) == collections.Counter(map(tuple, plain.collect()))
        held = joined.where("node_id = 'busy'").groupBy(F.spark_partition_id()).count().collect()
        assert len(held) > 4 and max(r["count"] for r in held) < 2000
    finally:
        spark.conf.unset(BROADCAST_MAX_ROWS_SETTING)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
