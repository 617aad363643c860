-- Exact median, median absolute deviation and extreme-outlier count per sensor path.
WITH v AS (
  SELECT subsystem || '.' || sensor || '.' || "parameter" AS sensor_path,
         CAST(value_hrf AS DOUBLE) AS x
  FROM digest_readings
  WHERE value_hrf <> 'NA' AND coalesce("parameter", '') <> 'id'
    AND regexp_full_match(value_hrf, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
    AND subsystem IS NOT NULL AND sensor IS NOT NULL AND "parameter" IS NOT NULL
), m AS (
  SELECT sensor_path, count(*) AS n, median(x) AS median FROM v GROUP BY sensor_path
), d AS (
  SELECT v.sensor_path, abs(x - m.median) AS dev FROM v JOIN m USING (sensor_path)
), a AS (
  SELECT sensor_path, median(dev) AS mad FROM d GROUP BY sensor_path
)
SELECT m.sensor_path, m.n, m.median, a.mad,
       (SELECT count(*) FROM d WHERE d.sensor_path = m.sensor_path AND d.dev > 5 * a.mad) AS n_outliers
FROM m JOIN a USING (sensor_path)
