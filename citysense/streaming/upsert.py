"""A serving table with the latest reading per node and sensor.

Each micro-batch is reduced to one candidate per (vsn, sensor_path) and stored as it is, so a
batch writes in proportion to its own size. The table is what all candidates give together: the
greatest ts wins, an equal ts keeps the larger value (NULL smallest) and adds up the rows at that
ts. This doesn't depend on the order of arrival.

    <table>/changes/batch=<b>/   candidates of one batch; a replayed batch replaces its own
    <table>/base/upto=<b>/       the table after batch b

When the changes since the last base have grown to its size, they are merged into a new one. So
readers open little more than the table itself, and a row is rewritten a number of times that
grows with the logarithm of the table. Earlier folders are left for a retention job to drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citysense.operators.enrich import accepted_air_quality, enrich, parse_messages
from citysense.operators.reports import latest_per_sensor
from citysense.session import path_exists, require_own_table

KEYS = ["vsn", "sensor_path"]
SERVING_SCHEMA = ("vsn string, sensor_path string, ts bigint, value_hrf double, "
                  "hrf_unit string, n_at_latest bigint")


def merge_latest(candidates: DataFrame) -> DataFrame:
    """One row per key from candidates of several batches."""
    at_time = candidates.groupBy(*KEYS, "ts").agg(F.max("value_hrf").alias("value_hrf"), F.max("hrf_unit").alias("hrf_unit"), F.sum("n_at_latest").alias("n_at_latest"))
    latest = at_time.groupBy(*KEYS).agg(F.max(F.struct("ts", "value_hrf", "hrf_unit", "n_at_latest")).alias("latest"))
    return latest.select(*KEYS, "latest.*")


def _bytes(spark: SparkSession, folder: str) -> int:
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(place).getLength()


def _batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers at the end of the names of the folders in a folder."""
    if not path_exists(spark, folder):
        return []
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    names = [s.getPath().getName() for s in place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place) if s.isDirectory()]
    return [int(name.partition("=")[2]) for name in names if "=" in name]


def _parts(spark: SparkSession, table: str) -> tuple[list[str], list[str], int]:
    """Folders that make up the table: the newest complete base, if any, and the changes after
    it; and the last batch in them."""
    whole = [b for b in _batches(spark, f"{table}/base") if path_exists(spark, f"{table}/base/upto={b}/_SUCCESS")]
    base = max(whole, default=-1)
    later = sorted(b for b in _batches(spark, f"{table}/changes") if b > base)
    return [f"{table}/base/upto={base}"] if whole else [], [f"{table}/changes/batch={b}" for b in later], max([base, *later])


def read_serving_table(spark: SparkSession, table: str) -> DataFrame:
    """The latest reading per node and sensor; empty before the first batch."""
    base, changes, _ = _parts(spark, table)
    if not base and not changes:
        return spark.createDataFrame([], SERVING_SCHEMA)
    stored = spark.read.schema(SERVING_SCHEMA).parquet(*base, *changes)
    return merge_latest(stored).select(*[c.split(" ")[0] for c in SERVING_SCHEMA.split(", ")])


def merge_changes(spark: SparkSession, table: str) -> None:
    """Write a new base if the changes since the last one are as large as it is."""
    base, changes, last = _parts(spark, table)
    if changes and sum(_bytes(spark, c) for c in changes) >= sum(_bytes(spark, b) for b in base):
        read_serving_table(spark, table).write.mode("overwrite").parquet(f"{table}/base/upto={last}")


def upsert_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (latest_per_sensor(batch).withColumn("batch", F.lit(int(batch_id)).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{table}/changes"))
        merge_changes(batch.sparkSession, table)
    return write


def start_upsert_stream(messages: DataFrame, nodes: DataFrame, sensors: DataFrame,
                        table: str, checkpoint: str, trigger: str | None = "5 seconds",
                        available_now: bool = False) -> StreamingQuery:
    """Start the stream. Changes are numbered by batch, so a table belongs to one checkpoint."""
    require_own_table(messages.sparkSession, table, checkpoint)
    facts = enrich(accepted_air_quality(parse_messages(messages, keep=())), nodes, sensors)
    writer = (facts.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_writer(table)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=trigger)
    return writer.start()
