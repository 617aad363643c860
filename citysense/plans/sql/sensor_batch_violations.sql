-- Key violations of the digest sensors taken as one batch against the stored sensors.
WITH b AS (
  SELECT subsystem || '.' || sensor || '.' || "parameter" AS sensor_path FROM digest_sensors
), k AS (
  SELECT sensor_path, count(*) AS n_rows FROM b GROUP BY sensor_path
)
SELECT sensor_path, 'null_key' AS reason, n_rows FROM k WHERE sensor_path IS NULL
UNION ALL
SELECT sensor_path, 'repeated_in_batch', n_rows FROM k WHERE n_rows > 1
UNION ALL
SELECT sensor_path, 'already_stored', n_rows FROM k
WHERE sensor_path IN (SELECT sensor_path FROM sensor_registry)
