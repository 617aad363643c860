-- Every distinct path on the readings topic with volume, time range and status.
WITH {wire}
SELECT sensor_path, count(*) AS n_messages, min(ts) AS first_ts, max(ts) AS last_ts,
       sensor_path IN (SELECT sensor_path FROM sensor_registry) AS in_registry,
       sensor_path LIKE 'chemsense.%' OR sensor_path LIKE 'alphasense.opc_n2.pm%' AS air_quality
FROM wire WHERE sensor_path IS NOT NULL GROUP BY sensor_path
