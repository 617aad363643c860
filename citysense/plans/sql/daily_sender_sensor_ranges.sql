-- Per node as sent, air-quality path and UTC day: volume and rounded value range.
WITH {wire}, r AS (
  SELECT node_id, sensor_path, CAST(make_timestamp(ts * 1000000) AS DATE) AS day,
         CASE WHEN abs(CAST(value_hrf AS DOUBLE)) < 1e16
              THEN round(CAST(value_hrf AS DOUBLE), 2) END AS v
  FROM wire
  WHERE ts IS NOT NULL AND (sensor_path LIKE 'chemsense.%' OR sensor_path LIKE 'alphasense.opc_n2.pm%')
)
SELECT node_id, sensor_path, day, count(*) AS n_messages, count(v) AS n_values,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM r GROUP BY node_id, sensor_path, day
