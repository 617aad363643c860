"""Reports over the readings topic and the enriched observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citysense.operators import health as H
from citysense.operators import reports as R
from citysense.operators.enrich import parse_messages
from citysense.plans import inputs
from citysense.plans.observations import enriched_rows, parse_wire_messages

TEMPERATURE_PATH = "metsense.thx20.temperature"
NOISE_PATH = "audiosense.spl20.intensity"


def filter_valid_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.filter_valid_range(parse_wire_messages(spark, tables_dir),
                                inputs.sensors(spark, tables_dir))


def out_of_range_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.out_of_range_counts(parse_wire_messages(spark, tables_dir),
                                 inputs.sensors(spark, tables_dir))


def dimension_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dimension_coverage(enriched_rows(spark, tables_dir),
                                inputs.sensors(spark, tables_dir))


def sensor_path_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sensor_path_inventory(parse_wire_messages(spark, tables_dir),
                                   inputs.sensors(spark, tables_dir))


def vsn_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.vsn_collisions(inputs.nodes(spark, tables_dir),
                            parse_wire_messages(spark, tables_dir))


def node_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.node_activity(parse_wire_messages(spark, tables_dir))


def daily_node_sensor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_node_sensor_stats(parse_wire_messages(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_messages(inputs.messages(spark, tables_dir), keep=("timestamp",))
    return R.late_messages(parsed)


def top_reporting_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_nodes(parse_wire_messages(spark, tables_dir), 10)


def duplicate_payload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.duplicate_payloads(inputs.messages(spark, tables_dir))


def approx_active_nodes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.active_nodes_daily(parse_wire_messages(spark, tables_dir))


def latest_reading_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_per_sensor(enriched_rows(spark, tables_dir))


def area_hourly_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.area_hourly(enriched_rows(spark, tables_dir))


def cell_hourly_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.cell_hourly(enriched_rows(spark, tables_dir))


def area_pm25_alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.alert_episodes(area_hourly_air_quality(spark, tables_dir))


def area_daily_exposure_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.exposure_index(area_hourly_air_quality(spark, tables_dir))


def least_exposure_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.least_exposure_routes(cell_hourly_air_quality(spark, tables_dir))


def pm25_city_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.city_map(cell_hourly_air_quality(spark, tables_dir))


def heat_island_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    paired = R.paired_readings(parse_wire_messages(spark, tables_dir),
                               inputs.nodes(spark, tables_dir), TEMPERATURE_PATH,
                               require_area=True)
    return R.heat_island_anomaly(paired)


def noise_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    paired = R.paired_readings(parse_wire_messages(spark, tables_dir),
                               inputs.nodes(spark, tables_dir), NOISE_PATH,
                               require_location=True)
    return R.loudest_cells(paired, 5)


def approx_pm_quantiles_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.pm_quantiles_by_area(enriched_rows(spark, tables_dir))


def cell_hourly_pm25_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly PM2.5 air-quality index and category per 0.01 degree cell."""
    from citysense.operators.air_index import cell_hourly_pm25_index as index
    return index(R.cell_hourly(enriched_rows(spark, tables_dir)))


def pm25_forecast_next_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.pm25_forecast(enriched_rows(spark, tables_dir))
