-- Nearest registered node of every usable fix by great-circle distance (ties: smaller id).
WITH f AS (
  SELECT point_id, arg_min(lat, (ts, lat, lon)) AS lat, arg_min(lon, (ts, lat, lon)) AS lon
  FROM location_traces
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
  GROUP BY point_id
), n AS (
  SELECT node_id, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon
  FROM node_registry WHERE lat IS NOT NULL AND lon IS NOT NULL
), d AS (
  SELECT f.point_id, n.node_id,
         2 * 6371008.8 * asin(least(1.0, sqrt(
           pow(sin(radians(n.lat - f.lat) / 2), 2)
           + cos(radians(f.lat)) * cos(radians(n.lat)) * pow(sin(radians(n.lon - f.lon) / 2), 2))))
           AS distance_m
  FROM f, n
)
SELECT point_id, arg_min(node_id, (distance_m, node_id)) AS node_id, min(distance_m) AS distance_m
FROM d GROUP BY point_id
