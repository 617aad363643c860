-- Daily contaminant means per area over their reference levels, and the sum of the three.
WITH {wire}, h AS (
  SELECT community_area, sensor_path, CAST(floor(ts / 3600) * 3600 AS BIGINT) AS hour_start, avg(value_hrf) AS v
  FROM facts WHERE community_area IS NOT NULL GROUP BY 1, 2, 3 HAVING avg(value_hrf) IS NOT NULL
), d AS (
  SELECT community_area, CAST(make_timestamp(hour_start * 1000000) AS DATE) AS day,
         avg(v) FILTER (sensor_path = 'alphasense.opc_n2.pm2_5') / 15 AS pm25_ratio,
         avg(v) FILTER (sensor_path = 'chemsense.no2.concentration') / 0.013 AS no2_ratio,
         avg(v) FILTER (sensor_path = 'chemsense.co.concentration') / 3.5 AS co_ratio
  FROM h GROUP BY 1, 2
)
SELECT *, pm25_ratio + no2_ratio + co_ratio AS exposure_index
FROM d WHERE coalesce(pm25_ratio, no2_ratio, co_ratio) IS NOT NULL
