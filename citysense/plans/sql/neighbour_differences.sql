-- Daily means against the median of the five nearest nodes with the same sensor: mean difference and slope.
WITH n AS (
  SELECT node_id, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon FROM node_registry WHERE lat IS NOT NULL AND lon IS NOT NULL
), v AS (
  SELECT node_id, subsystem || '.' || sensor || '.' || "parameter" AS path,
         CAST(try_strptime("timestamp", '%Y/%m/%d %H:%M:%S') AS DATE) AS day, CAST(value_hrf AS DOUBLE) AS x
  FROM digest_readings JOIN n USING (node_id)
  WHERE "parameter" <> 'id' AND regexp_full_match(value_hrf, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
), m AS (
  SELECT node_id, path, day, avg(x) AS v FROM v WHERE path IS NOT NULL AND day IS NOT NULL GROUP BY node_id, path, day
), h AS (SELECT DISTINCT path, node_id, lat, lon FROM m JOIN n USING (node_id)
), p AS (
  SELECT a.path, a.node_id, b.node_id AS peer FROM h a JOIN h b ON a.path = b.path AND a.node_id <> b.node_id
  QUALIFY row_number() OVER (PARTITION BY a.path, a.node_id ORDER BY
    2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))), b.node_id) <= 5
), u AS (
  SELECT p.path, p.node_id, m.day, median(m.v) AS usual FROM p JOIN m ON m.path = p.path AND m.node_id = p.peer GROUP BY ALL
), d AS (
  SELECT m.node_id, m.path, m.day - DATE '1970-01-01' AS day, m.v - u.usual AS apart FROM m JOIN u ON m.path = u.path AND m.node_id = u.node_id AND m.day = u.day
), r AS (
  SELECT node_id, path AS sensor_path, count(*) AS n_days, avg(apart) AS bias, CASE WHEN count(*) >= 3 THEN regr_slope(apart, day) END AS drift FROM d GROUP BY ALL
)
SELECT node_id, sensor_path, n_days, CASE WHEN abs(bias) < 1e-9 THEN 0 ELSE bias END AS bias, CASE WHEN abs(drift) < 1e-9 THEN 0 ELSE drift END AS drift_per_day FROM r
