-- Runs of hours per area in which the mean PM2.5 of the last 24 hours is above 15.
WITH {wire}, h AS (
  SELECT community_area, CAST(floor(ts / 3600) * 3600 AS BIGINT) AS hour_start, avg(value_hrf) AS v
  FROM facts WHERE community_area IS NOT NULL AND sensor_path = 'alphasense.opc_n2.pm2_5'
  GROUP BY 1, 2 HAVING avg(value_hrf) IS NOT NULL
), clock AS (
  SELECT community_area, unnest(generate_series(min(hour_start), max(hour_start) + 82800, 3600)) AS hour
  FROM h GROUP BY community_area
), m AS (
  SELECT c.community_area, c.hour, avg(h.v) AS day_mean
  FROM clock c JOIN h ON h.community_area = c.community_area AND h.hour_start BETWEEN c.hour - 82800 AND c.hour
  GROUP BY 1, 2
), a AS (
  SELECT *, hour - 3600 * row_number() OVER (PARTITION BY community_area ORDER BY hour) AS run
  FROM m WHERE round(day_mean, 4) > 15
)
SELECT community_area, min(hour) AS episode_start, max(hour) + 3600 AS episode_end, count(*) AS n_hours, max(day_mean) AS peak_mean
FROM a GROUP BY community_area, run
