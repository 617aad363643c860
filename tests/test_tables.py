import collections

from pyspark.sql import functions as F

from citysense.plans import observations as O

OBS = ("ts bigint, vsn string, sensor_path string, value_hrf double, hrf_unit string, "
       "lat double, lon double, community_area string")


def test_chunked_round_trip_and_pruned_read(spark, odd):
    facts = O.enriched_rows(spark, odd)
    summary = O.write_time_chunked_job(spark, odd)
    assert summary.agg(F.sum("n_rows")).first()[0] == facts.count()
    start, end = 1_768_000_000, 1_769_500_000
    got = O.read_time_range_pruned(spark, odd, start, end)
    exp = facts.where((F.col("ts") >= start) & (F.col("ts") < end))
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
