-- Runs of at least 10 identical value texts per sensor of a node (distinct rows, time order).
WITH r AS (
  SELECT DISTINCT * FROM digest_readings
), t AS (
  SELECT node_id, subsystem, sensor, "parameter", value_hrf,
         try_strptime("timestamp", '%Y/%m/%d %H:%M:%S') AS t
  FROM r
  WHERE try_strptime("timestamp", '%Y/%m/%d %H:%M:%S') IS NOT NULL
    AND value_hrf <> 'NA' AND coalesce("parameter", '') <> 'id'
), o AS (
  SELECT *, row_number() OVER (PARTITION BY node_id, subsystem, sensor, "parameter"
                               ORDER BY t, value_hrf COLLATE "C") AS rn,
            row_number() OVER (PARTITION BY node_id, subsystem, sensor, "parameter", value_hrf
                               ORDER BY t, value_hrf COLLATE "C") AS rv
  FROM t
)
SELECT node_id, subsystem || '.' || sensor || '.' || "parameter" AS sensor_path, value_hrf,
       min(t) AS run_start, max(t) AS run_end, count(*) AS run_length
FROM o
GROUP BY node_id, subsystem, sensor, "parameter", value_hrf, rn - rv
HAVING count(*) >= 10
