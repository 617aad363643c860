-- Hourly statistics per 0.01-degree cell and sensor.
WITH {wire}
SELECT lat, lon, sensor_path, CAST(floor(ts / 3600) * 3600 AS BIGINT) AS hour_start,
       count(*) AS n_rows, count(value_hrf) AS n_values, avg(value_hrf) AS avg_value,
       min(value_hrf) AS min_value, max(value_hrf) AS max_value
FROM facts WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3, 4
