-- The five loudest 0.01-degree cells of every hour.
WITH {wire}, p AS (
  SELECT CAST(floor(w.ts / 3600) * 3600 AS BIGINT) AS hour_start,
         CAST(round(n.lat, 2) AS DOUBLE) AS lat, CAST(round(n.lon, 2) AS DOUBLE) AS lon,
         round(CAST(w.value_hrf AS DOUBLE), 2) AS v
  FROM wire w JOIN node_registry n ON w.node_id = n.vsn
  WHERE w.sensor_path = 'audiosense.spl20.intensity' AND w.ts IS NOT NULL
    AND w.value_hrf IS NOT NULL AND abs(CAST(w.value_hrf AS DOUBLE)) < 1e16
    AND n.lat IS NOT NULL AND n.lon IS NOT NULL
), c AS (
  SELECT hour_start, lat, lon, avg(v) AS mean_db, count(*) AS n_values FROM p GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY mean_db DESC, lat, lon) AS INTEGER) AS rank
  FROM c
)
SELECT hour_start, rank, lat, lon, mean_db, n_values FROM r WHERE rank <= 5
