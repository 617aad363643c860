"""Input and state that must stop a job or give nothing, rather than lose data."""

import pytest
from pyspark.sql import functions as F

from citysense.functions.time import parse_iso_instant
from citysense.plans.observations import enriched_rows
from citysense.session import require_own_table


def test_table_of_another_checkpoint_is_refused(spark, tmp_dir):
    spark.range(1).write.parquet(f"{tmp_dir}/table")
    with pytest.raises(ValueError):
        require_own_table(spark, f"{tmp_dir}/table", f"{tmp_dir}/new-checkpoint")


def test_text_ending_in_a_line_break_is_no_time(spark):
    row = spark.createDataFrame([("2026-01-05T00:00:00\n", "2026-01-05T00:00:00")], "a string, b string")
    assert tuple(row.select(parse_iso_instant(F.col("a")).isNull(), parse_iso_instant(F.col("b")).isNull()).first()) == (True, False)
