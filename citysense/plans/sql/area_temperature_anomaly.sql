-- Area hourly mean air temperature against the city mean of the same hour.
WITH {wire}, p AS (
  SELECT n.community_area, CAST(floor(w.ts / 3600) * 3600 AS BIGINT) AS hour_start,
         round(CAST(w.value_hrf AS DOUBLE), 2) AS v
  FROM wire w JOIN node_registry n ON w.node_id = n.vsn
  WHERE w.sensor_path = 'metsense.thx20.temperature' AND w.ts IS NOT NULL
    AND w.value_hrf IS NOT NULL AND abs(CAST(w.value_hrf AS DOUBLE)) < 1e16
    AND n.community_area IS NOT NULL
), a AS (
  SELECT community_area, hour_start, avg(v) AS area_mean, count(*) AS n_values FROM p GROUP BY 1, 2
), c AS (
  SELECT hour_start, avg(v) AS city_mean FROM p GROUP BY 1
)
SELECT a.community_area, a.hour_start, a.area_mean, c.city_mean, a.area_mean - c.city_mean AS anomaly,
       a.n_values
FROM a JOIN c USING (hour_start)
