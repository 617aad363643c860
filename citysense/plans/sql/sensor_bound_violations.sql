-- Per bounded registry path: values, values below the minimum, values above the maximum.
WITH {wire}
SELECT s.sensor_path,
       count(w.value_hrf) AS n_values,
       count(*) FILTER (WHERE CAST(w.value_hrf AS DOUBLE) < CAST(s.hrf_min AS DOUBLE)) AS n_below,
       count(*) FILTER (WHERE CAST(w.value_hrf AS DOUBLE) > CAST(s.hrf_max AS DOUBLE)) AS n_above
FROM sensor_registry s
LEFT JOIN wire w ON w.sensor_path = s.sensor_path AND w.ts IS NOT NULL AND w.value_hrf IS NOT NULL
WHERE s.hrf_min IS NOT NULL OR s.hrf_max IS NOT NULL
GROUP BY s.sensor_path
