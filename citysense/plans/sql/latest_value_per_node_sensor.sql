-- Latest reading per known node and path: largest value at the greatest ts.
WITH {wire}, g AS (
  SELECT vsn, sensor_path, max(ts) AS ts FROM facts WHERE vsn IS NOT NULL GROUP BY 1, 2
)
SELECT g.vsn, g.sensor_path, g.ts, max(f.value_hrf) AS value_hrf, any_value(f.hrf_unit) AS hrf_unit,
       count(*) AS n_at_latest
FROM g JOIN facts f ON f.vsn = g.vsn AND f.sensor_path = g.sensor_path AND f.ts = g.ts
GROUP BY g.vsn, g.sensor_path, g.ts
