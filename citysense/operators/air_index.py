"""Air-quality index of fine particles (PM2.5) per cell and hour.

The index maps a concentration in ug/m3, truncated to one decimal, onto a
0-500 scale by linear interpolation inside the band that contains it, and
names the band. Concentrations above the last band report 500.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PM25_PATH = "alphasense.opc_n2.pm2_5"

# PM2.5 index bands (US EPA, 2024 revision): concentration low, concentration
# high, index low, index high, category.
PM25_BANDS = (
    (0.0, 9.0, 0, 50, "Good"),
    (9.1, 35.4, 51, 100, "Moderate"),
    (35.5, 55.4, 101, 150, "Unhealthy for Sensitive Groups"),
    (55.5, 125.4, 151, 200, "Unhealthy"),
    (125.5, 225.4, 201, 300, "Very Unhealthy"),
    (225.5, 325.4, 301, 500, "Hazardous"),
)


def truncated_concentration(mean: Column) -> Column:
    """Concentration cut (not rounded) to one decimal, as the index requires."""
    return F.floor(F.round(mean * 10, 6)) / 10


def pm25_index(conc: Column) -> tuple[Column, Column]:
    """(index, category) of a truncated, non-negative concentration."""
    index = None
    category = None
    for c_lo, c_hi, i_lo, i_hi, name in PM25_BANDS:
        inside = conc <= c_hi
        value = F.round(F.lit((i_hi - i_lo) / (c_hi - c_lo)) * (conc - c_lo) + i_lo).cast("int")
        index = F.when(inside, value) if index is None else index.when(inside, value)
        category = F.when(inside, name) if category is None else category.when(inside, name)
    index = index.otherwise(F.lit(500))
    category = category.otherwise(F.lit(PM25_BANDS[-1][4]))
    valid = conc.isNotNull() & (conc >= 0)
    return F.when(valid, index), F.when(valid, category)


def cell_hourly_pm25_index(cell_hourly: DataFrame) -> DataFrame:
    """Index per cell and hour from hourly cell means of PM2.5."""
    r = cell_hourly.where((F.col("sensor_path") == PM25_PATH) & F.col("avg_value").isNotNull())
    conc = truncated_concentration(F.col("avg_value"))
    index, category = pm25_index(conc)
    return r.select("lat", "lon", "hour_start", "n_values",
                    F.col("avg_value").alias("pm25_mean"), conc.alias("pm25_truncated"),
                    index.alias("aqi"), category.alias("category"))
