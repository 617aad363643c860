import datetime as dt

from pyspark.sql import functions as F

from citysense.operators.digest import join_commissioning_period, join_whitelist
from citysense.plans import inputs
from citysense.plans.observations import enriched_rows
from citysense.plans.tables import rebuild_observation_tables
from citysense.sinks.catalog import create_tables, reset_tables


def test_create_is_idempotent_and_reset_empties(spark, tmp_dir):
    names = create_tables(spark, tmp_dir, database="cs_test")
    create_tables(spark, tmp_dir, database="cs_test")
    row = (1800000, "v", "chemsense.co.concentration", 1.0, "ppm", 41.0, -87.0, "Loop", 1)
    spark.createDataFrame([row], spark.table("cs_test.observations").schema) \
        .write.insertInto("cs_test.observations")
    assert spark.table("cs_test.observations").count() == 1
    assert spark.table("cs_test.observations").where(F.col("chunk") == 1).count() == 1
    reset_tables(spark, tmp_dir, database="cs_test")
    assert sorted(names) == sorted(f"cs_test.{t}" for t in ("observations", "sensors", "nodes"))
    assert all(spark.table(n).count() == 0 for n in names)
    # The earlier files are still there.
    assert spark.read.parquet(f"{tmp_dir}/observations").count() == 1


def test_rebuilt_tables_hold_only_the_last_run(spark, odd, tmp_dir):
    columns = "table_name position column_name n_rows n_filled".split()
    first = rebuild_observation_tables(spark, odd, "cs_rebuilt", tmp_dir).collect()
    second = rebuild_observation_tables(spark, odd, "cs_rebuilt", tmp_dir)
    assert second.columns == columns and second.collect() == first
    tables = {"observations": enriched_rows(spark, odd), "sensors": inputs.sensors(spark, odd), "nodes": inputs.nodes(spark, odd)}
    expected = []
    for name, df in tables.items():
        rows = df.collect()
        expected += [(name, i, c, len(rows), sum(r[c] is not None for r in rows)) for i, c in enumerate(df.columns, 1)]
    assert [tuple(r) for r in first] == expected


def test_whitelist_and_commissioning(spark):
    # Node rows made up for the test: a re-commissioned node and another project.
    nodes = spark.createDataFrame([
        ("n1", "chicago", "001", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 10)),
        ("n1", "chicago", "00X", dt.datetime(2026, 1, 5), None),
        ("n2", "denver", "002", dt.datetime(2026, 1, 1), None),
    ], "node_id string, project_id string, vsn string, start_timestamp timestamp, end_timestamp timestamp")
    readings = spark.createDataFrame([
        ("n1", dt.datetime(2025, 12, 31)), ("n1", dt.datetime(2026, 1, 2)),
        ("n1", dt.datetime(2026, 1, 6)), ("n1", dt.datetime(2026, 2, 1)),
        ("n2", dt.datetime(2026, 1, 6)), ("n3", dt.datetime(2026, 1, 6)),
    ], "node_id string, t timestamp")
    listed = join_whitelist(readings, nodes, "chicago")
    assert sorted(r.t.day for r in listed.collect()) == [1, 2, 6, 31]
    inside = join_commissioning_period(listed, nodes, "chicago")
    assert sorted((r.t.month, r.t.day, r.vsn) for r in inside.collect()) == \
        [(1, 2, "001"), (1, 6, "00X"), (2, 1, "00X")]
