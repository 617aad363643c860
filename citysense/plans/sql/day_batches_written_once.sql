-- Enriched rows of every readings message with the day batch of its broker time.
WITH {wire}, b AS (
  SELECT w.*, CAST(floor((epoch_us(w."timestamp") / 1e6 - 1767571200) / 86400) AS BIGINT) AS batch_id
  FROM wire w
)
SELECT b.ts, n.vsn, b.sensor_path,
       CASE WHEN abs(CAST(b.value_hrf AS DOUBLE)) < 1e16 THEN round(CAST(b.value_hrf AS DOUBLE), 2) END AS value_hrf,
       s.hrf_unit, CAST(round(n.lat, 2) AS DOUBLE) AS lat, CAST(round(n.lon, 2) AS DOUBLE) AS lon,
       n.community_area, b.batch_id
FROM b
LEFT JOIN node_registry n ON b.node_id = n.vsn
LEFT JOIN sensor_registry s ON b.sensor_path = s.sensor_path
WHERE b.ts IS NOT NULL AND (b.sensor_path LIKE 'chemsense.%' OR b.sensor_path LIKE 'alphasense.opc_n2.pm%')
