-- Readings of any path with time and path, unenriched, value widened unrounded.
WITH {wire}
SELECT ts, node_id AS vsn, sensor_path, CAST(value_hrf AS DOUBLE) AS value_hrf,
       CAST(NULL AS VARCHAR) AS hrf_unit, CAST(NULL AS DOUBLE) AS lat,
       CAST(NULL AS DOUBLE) AS lon, CAST(NULL AS VARCHAR) AS community_area
FROM wire WHERE ts IS NOT NULL AND sensor_path IS NOT NULL
