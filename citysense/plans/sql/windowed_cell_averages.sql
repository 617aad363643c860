-- 15-minute averages per 0.01-degree cell and sensor over rows with location and value.
WITH {wire}
SELECT CAST(floor(ts / 900) * 900 AS BIGINT) AS window_start, lat, lon, sensor_path,
       count(*) AS n_values, avg(value_hrf) AS mean_value, max(value_hrf) AS max_value
FROM facts WHERE lat IS NOT NULL AND lon IS NOT NULL AND value_hrf IS NOT NULL
GROUP BY 1, 2, 3, 4
