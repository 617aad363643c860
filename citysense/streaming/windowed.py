"""Event-time windows over the enriched stream.

Readings are averaged per 15-minute tumbling window, 0.01 degree cell and
sensor. A 4-day watermark bounds the window state while still accepting
messages that arrive days late. The query runs in update mode: every batch
emits the windows it changed, written under the batch id, and the final
value of a window is its row from the latest batch that emitted it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citysense.operators.enrich import enrich, accepted_air_quality, parse_messages
from citysense.session import require_own_table

WINDOW = "15 minutes"
LATENESS = "4 days"


def windowed_cells(facts: DataFrame, window: str = WINDOW, lateness: str = LATENESS) -> DataFrame:
    """Streaming aggregate of fact rows with a location and a value."""
    r = (facts.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                     & F.col("value_hrf").isNotNull())
         .withColumn("event_time", F.timestamp_seconds("ts"))
         .withWatermark("event_time", lateness))
    g = r.groupBy(F.window("event_time", window).alias("w"), "lat", "lon", "sensor_path").agg(
        F.count(F.lit(1)).alias("n_values"), F.avg("value_hrf").alias("mean_value"),
        F.max("value_hrf").alias("max_value"))
    return g.select(F.unix_seconds(F.col("w.start")).alias("window_start"), "lat", "lon",
                    "sensor_path", "n_values", "mean_value", "max_value")


def start_windowed_stream(messages: DataFrame, nodes: DataFrame, sensors: DataFrame,
                          out_path: str, checkpoint: str, trigger: str | None = "5 seconds",
                          available_now: bool = False) -> StreamingQuery:
    """Start the stream. Later batches replace earlier window values, so a table belongs to one
    checkpoint."""
    require_own_table(messages.sparkSession, out_path, checkpoint)
    facts = enrich(accepted_air_quality(parse_messages(messages, keep=())), nodes, sensors)

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out_path))

    writer = (windowed_cells(facts).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=trigger)
    return writer.start()


def latest_window_values(spark: SparkSession, out_path: str) -> DataFrame:
    """Final value of each window: its row from the latest emitting batch."""
    keys = ["window_start", "lat", "lon", "sensor_path"]
    df = spark.read.parquet(out_path)
    best = df.groupBy(*keys).agg(F.max(F.struct(
        F.col("batch_id"), "n_values", "mean_value", "max_value")).alias("b"))
    return best.select(*keys, F.col("b.n_values").alias("n_values"),
                       F.col("b.mean_value").alias("mean_value"),
                       F.col("b.max_value").alias("max_value"))
