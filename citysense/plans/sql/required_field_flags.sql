-- Air-quality messages flagged by whether time and path are both present.
WITH {wire}
SELECT "partition", "offset", ts IS NOT NULL AND sensor_path IS NOT NULL AS accepted
FROM wire
WHERE sensor_path LIKE 'chemsense.%' OR sensor_path LIKE 'alphasense.opc_n2.pm%'
