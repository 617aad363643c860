-- Largest number of residents present at one moment, per day and cell, from every change of their number.
WITH fx AS (
  SELECT point_id, min((ts, lat, lon, person_id)) AS k FROM location_traces
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0) GROUP BY point_id
), f AS (
  SELECT epoch_us(k[1]) AS a, lead(epoch_us(k[1])) OVER (PARTITION BY k[4] ORDER BY k[1], point_id) AS next,
         CAST(round(CAST(k[2] AS DECIMAL(12, 6)), 2) AS DOUBLE) AS lat, CAST(round(CAST(k[3] AS DECIMAL(12, 6)), 2) AS DOUBLE) AS lon
  FROM fx
), s AS (
  SELECT lat, lon, d, greatest(a, d * 86400000000) AS a, least(next, a + 600000000, (d + 1) * 86400000000) AS b
  FROM (SELECT *, unnest(range(a // 86400000000, (least(next, a + 600000000) - 1) // 86400000000 + 1)) AS d FROM f WHERE next > a)
), m AS (
  SELECT lat, lon, d, us, sum(step) AS change
  FROM (SELECT lat, lon, d, a AS us, 1 AS step FROM s UNION ALL SELECT lat, lon, d, b, -1 FROM s) GROUP BY ALL
), p AS (
  SELECT *, sum(change) OVER (PARTITION BY lat, lon, d ORDER BY us) AS present FROM m
), t AS (SELECT lat, lon, d, sum(b - a) / 1e6 AS secs FROM s GROUP BY ALL)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, lat, lon, CAST(max(present) AS BIGINT) AS peak_residents,
       make_timestamp(arg_max(us, (present, -us))) AS peak_start, any_value(secs) AS resident_seconds
FROM p JOIN t USING (lat, lon, d) GROUP BY d, lat, lon
