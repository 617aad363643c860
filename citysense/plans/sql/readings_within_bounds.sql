-- Readings with a time whose value lies within the bounds of their sensor.
WITH {wire}
SELECT w."partition", w."offset", w.sensor_path, w.value_hrf
FROM wire w LEFT JOIN sensor_registry s ON w.sensor_path = s.sensor_path
WHERE w.ts IS NOT NULL AND w.value_hrf IS NOT NULL
  AND (s.hrf_min IS NULL OR CAST(w.value_hrf AS DOUBLE) >= CAST(s.hrf_min AS DOUBLE))
  AND (s.hrf_max IS NULL OR CAST(w.value_hrf AS DOUBLE) <= CAST(s.hrf_max AS DOUBLE))
