-- Per UTC day: enriched rows, rows without node, without known sensor, without value.
WITH {wire}
SELECT CAST(make_timestamp(f.ts * 1000000) AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE f.vsn IS NULL) AS n_unknown_node,
       count(*) FILTER (WHERE f.sensor_path NOT IN (SELECT sensor_path FROM sensor_registry)) AS n_unknown_sensor,
       count(*) FILTER (WHERE f.value_hrf IS NULL) AS n_null_value
FROM facts f GROUP BY 1
