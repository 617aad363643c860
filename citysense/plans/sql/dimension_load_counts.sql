-- Rows before, added and after when loading absent sensors and nodes from the digest.
WITH sb AS (
  SELECT DISTINCT subsystem || '.' || sensor || '.' || "parameter" AS sensor_path, subsystem,
         "parameter", NULLIF(trim(hrf_unit), '') AS hrf_unit, hrf_minval, hrf_maxval
  FROM digest_sensors
), s_new AS (
  SELECT DISTINCT sensor_path FROM sb
  WHERE sensor_path IS NOT NULL AND sensor_path NOT IN (SELECT sensor_path FROM sensor_registry)
), n_new AS (
  SELECT DISTINCT node_id FROM digest_nodes
  WHERE node_id IS NOT NULL AND node_id NOT IN (SELECT node_id FROM node_registry)
)
SELECT 'sensors' AS table_name, (SELECT count(*) FROM sensor_registry) AS rows_before,
       (SELECT count(*) FROM s_new) AS rows_added,
       (SELECT count(*) FROM sensor_registry) + (SELECT count(*) FROM s_new) AS rows_after
UNION ALL
SELECT 'nodes', (SELECT count(*) FROM node_registry), (SELECT count(*) FROM n_new),
       (SELECT count(*) FROM node_registry) + (SELECT count(*) FROM n_new)
