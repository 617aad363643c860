-- Air-quality messages without a usable time.
WITH {wire}
SELECT "partition", "offset", payload, sensor_path, 'ts_missing' AS reason
FROM wire
WHERE ts IS NULL AND (sensor_path LIKE 'chemsense.%' OR sensor_path LIKE 'alphasense.opc_n2.pm%')
