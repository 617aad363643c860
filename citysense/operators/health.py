"""Air quality for residents and health services: episodes, a combined index, and clean routes."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PM25_PATH = "alphasense.opc_n2.pm2_5"
#: 24-hour guideline for PM2.5, in µg/m³.
PM25_GUIDELINE = 15.0
#: Sensor paths with their reference levels, in the sensors' units (24-hour guidelines).
REFERENCE_LEVELS = {"pm25": (PM25_PATH, PM25_GUIDELINE), "no2": ("chemsense.no2.concentration", 0.013), "co": ("chemsense.co.concentration", 3.5)}

HOUR = 3600
#: The city's grid of 0.01 degree cells, in hundredths of a degree: first and last latitude, then
#: longitude. Routes start at CENTRE.
GRID = ((4165, 4201), (-8793, -8753))
CENTRE = (4188, -8763)


def alert_episodes(hourly: DataFrame, path: str = PM25_PATH, guideline: float = PM25_GUIDELINE, hours: int = 24) -> DataFrame:
    """Runs of clock hours whose trailing mean over ``hours`` is above the guideline, per area.

    ``hourly`` has community_area, sensor_path, hour_start and avg_value. Every hourly mean counts
    for the hour it belongs to and those after it that look back on it, so hours without data
    have a mean too, as long as one of their last ``hours`` has data."""
    seen = hourly.where((F.col("sensor_path") == path) & F.col("avg_value").isNotNull())
    looking_back = F.sequence("hour_start", F.col("hour_start") + (hours - 1) * HOUR, F.lit(HOUR).cast("long"))
    means = seen.select("community_area", "avg_value", F.explode(looking_back).alias("hour")).groupBy("community_area", "hour").agg(F.avg("avg_value").alias("day_mean"))
    alerts = means.where(F.round("day_mean", 4) > guideline)
    # In a run of consecutive hours, the hour less its place among the area's alerts is constant.
    place = F.row_number().over(Window.partitionBy("community_area").orderBy("hour"))
    return alerts.withColumn("run", F.col("hour") - place * HOUR).groupBy("community_area", "run").agg(
        F.min("hour").alias("episode_start"), (F.max("hour") + HOUR).alias("episode_end"), F.count("*").alias("n_hours"), F.max("day_mean").alias("peak_mean")).drop("run")


def exposure_index(hourly: DataFrame) -> DataFrame:
    """Daily mean of each contaminant over its reference level, per area, and their sum; the sum
    is NULL when one is missing, so that such days don't look clean."""
    levels = REFERENCE_LEVELS.items()
    known = hourly.where(F.col("sensor_path").isin([path for path, _ in REFERENCE_LEVELS.values()]) & F.col("avg_value").isNotNull())
    ratios = [(F.avg(F.when(F.col("sensor_path") == path, F.col("avg_value"))) / level).alias(f"{name}_ratio") for name, (path, level) in levels]
    daily = known.groupBy("community_area", F.to_date(F.timestamp_seconds("hour_start")).alias("day")).agg(*ratios)
    return daily.withColumn("exposure_index", sum((F.col(f"{name}_ratio") for name, _ in levels), F.lit(0.0)))


def _grid_days(cells: DataFrame, path: str) -> DataFrame:
    """Days with a value of one sensor inside the city's grid: day, cells. Each cell with a value has
    its place, and the sum and number of its hourly means. The grid bounds the size of a day."""
    (south, north), (west, east) = GRID
    place = [F.round(F.col(c) * 100).cast("int").alias(c) for c in ("lat", "lon")]
    inside = cells.where((F.col("sensor_path") == path) & F.col("avg_value").isNotNull()).select(*place, "avg_value", F.to_date(F.timestamp_seconds("hour_start")).alias("day"))
    inside = inside.where(F.col("lat").between(south, north) & F.col("lon").between(west, east))
    costs = inside.groupBy("day", "lat", "lon").agg(F.sum("avg_value").alias("total"), F.count("*").alias("n"))
    return costs.groupBy("day").agg(F.collect_list(F.struct("lat", "lon", "total", "n")).alias("cells"))


def _cheapest_routes(costs: dict[tuple[int, int], float], default: float) -> dict[tuple[int, int], tuple[float, tuple[int, int] | None]]:
    """For each cell of the grid the least sum of costs on the way from the centre, and the cell before it."""
    (south, north), (west, east) = GRID
    cost = lambda cell: max(costs.get(cell, default), 0.0)
    best, agenda = {}, [(cost(CENTRE), CENTRE, None)]
    while agenda:
        total, cell, before = heapq.heappop(agenda)
        if cell in best:
            continue
        best[cell] = total, before
        lat, lon = cell
        for near in ((lat + 1, lon), (lat - 1, lon), (lat, lon + 1), (lat, lon - 1)):
            if near not in best and south <= near[0] <= north and west <= near[1] <= east:
                heapq.heappush(agenda, (total + cost(near), near, cell))
    return best


def least_exposure_routes(cells: DataFrame, path: str = PM25_PATH) -> DataFrame:
    """For each day and cell of the city's grid the route from the centre that meets the least of
    a contaminant: day, lat, lon, exposure, route.

    ``cells`` has lat, lon, sensor_path, hour_start and avg_value. A route moves by one cell north,
    south, east or west. A cell without a value that day costs the mean of all values of the day,
    and a negative cost counts as 0. Days are spread over the tasks; the grid bounds a day's size."""
    days = _grid_days(cells, path)

    def routes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for day, known in zip(batch["day"], batch["cells"]):
                default = sum(c["total"] for c in known) / sum(c["n"] for c in known)
                best = _cheapest_routes({(c["lat"], c["lon"]): c["total"] / c["n"] for c in known}, default)
                rows = []
                for cell, (exposure, _) in best.items():
                    route, at = [], cell
                    while at:
                        route.append({"lat": at[0] / 100, "lon": at[1] / 100})
                        at = best[at][1]
                    rows.append((day, cell[0] / 100, cell[1] / 100, exposure, route[::-1]))
                yield pd.DataFrame(rows, columns=["day", "lat", "lon", "exposure", "route"])

    return days.mapInPandas(routes, "day date, lat double, lon double, exposure double, route array<struct<lat: double, lon: double>>")


def _nearness(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """1 / d² for every two cells of the grid, d being the angle between them; 0 for a cell itself."""
    a, b = np.radians(lat), np.radians(lon)
    half = np.sin((a[:, None] - a) / 2) ** 2 + np.cos(a)[:, None] * np.cos(a) * np.sin((b[:, None] - b) / 2) ** 2
    np.fill_diagonal(half, 1)
    near = (2 * np.arcsin(np.sqrt(half))) ** -2
    np.fill_diagonal(near, 0)
    return near


def city_map(cells: DataFrame, path: str = PM25_PATH) -> DataFrame:
    """Daily value of a contaminant in every cell of the city's grid: day, lat, lon, measured,
    estimated, pm25.

    ``cells`` has lat, lon, sensor_path, hour_start and avg_value. The estimate is the mean of all
    other cells measured that day, weighted by 1 / distance²; it never uses the cell's own value, so
    measured - estimated tells the map's error. Days are spread over the tasks."""
    def maps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (south, north), (west, east) = GRID
        lat, lon = (c.ravel() for c in np.meshgrid(np.arange(south, north + 1), np.arange(west, east + 1), indexing="ij"))
        near = _nearness(lat / 100, lon / 100)
        for batch in batches:
            for day, known in zip(batch["day"], batch["cells"]):
                at = np.array([(c["lat"] - south) * (east - west + 1) + c["lon"] - west for c in known])
                values = np.array([c["total"] / c["n"] for c in known])
                measured = np.full(len(lat), np.nan)
                measured[at] = values
                weights = near[:, at]
                others = weights.sum(axis=1)
                estimated = np.where(others > 0, weights @ values / np.where(others > 0, others, 1), np.nan).clip(values.min(), values.max())
                table = pd.DataFrame({"day": day, "lat": lat / 100, "lon": lon / 100, "measured": measured, "estimated": estimated,
                                      "pm25": np.where(np.isnan(measured), estimated, measured)})
                yield table.astype(object).where(table.notna(), None)

    return _grid_days(cells, path).mapInPandas(maps, "day date, lat double, lon double, measured double, estimated double, pm25 double")
