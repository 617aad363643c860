-- Daily time-weighted exposure per resident and contaminant along usable fixes.
WITH {wire}, avgs AS (
  SELECT lat, lon, sensor_path, CAST(floor(ts / 3600) * 3600 AS BIGINT) AS hour_start,
         avg(value_hrf) AS a
  FROM facts
  WHERE lat IS NOT NULL AND lon IS NOT NULL
    AND sensor_path IN ('alphasense.opc_n2.pm2_5', 'chemsense.no2.concentration',
                        'chemsense.co.concentration')
  GROUP BY 1, 2, 3, 4 HAVING avg(value_hrf) IS NOT NULL
), fx AS (
  SELECT point_id, arg_min(person_id, (ts, lat, lon)) AS person_id, min((ts, lat, lon)) AS k
  FROM location_traces
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
  GROUP BY point_id
), f AS (
  SELECT point_id, person_id, k[1] AS ts, k[2] AS lat, k[3] AS lon FROM fx
), w AS (
  SELECT *, least(600.0, (epoch_us(lead(ts) OVER (PARTITION BY person_id ORDER BY ts, point_id))
                          - epoch_us(ts)) / 1e6) AS wgt
  FROM f
), c AS (
  SELECT person_id, wgt,
         CAST(round(CAST(lat AS DECIMAL(12, 6)), 2) AS DOUBLE) AS lat,
         CAST(round(CAST(lon AS DECIMAL(12, 6)), 2) AS DOUBLE) AS lon,
         CAST(floor(epoch_us(ts) / 1e6 / 3600) * 3600 AS BIGINT) AS hour_start,
         CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day
  FROM w WHERE wgt > 0
)
SELECT c.person_id, c.day, a.sensor_path, sum(a.a * c.wgt) / 3600 AS exposure,
       sum(c.wgt) AS covered_seconds
FROM c JOIN avgs a ON a.lat = c.lat AND a.lon = c.lon AND a.hour_start = c.hour_start
GROUP BY 1, 2, 3
