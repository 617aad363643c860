-- Published digest readings of project chicago as observation rows (shared as the
-- CTE "digest_facts"). A reading is published when a chicago row of its node
-- covers its time in [start, end) (empty end: open); the covering row with the
-- latest start (then smallest VSN) gives the VSN; then the enrichment rules apply.
digest_nodes_typed AS (
  SELECT node_id, vsn, try_strptime(start_timestamp, '%Y/%m/%d %H:%M:%S') AS s,
         try_strptime(end_timestamp, '%Y/%m/%d %H:%M:%S') AS e
  FROM digest_nodes WHERE project_id = 'chicago'
), digest_rows AS (
  SELECT row_number() OVER () AS rid, *, try_strptime("timestamp", '%Y/%m/%d %H:%M:%S') AS t
  FROM digest_readings
), digest_cover AS (
  SELECT r.*, n.vsn AS pick,
         row_number() OVER (PARTITION BY r.rid ORDER BY n.s DESC, n.vsn COLLATE "C" ASC NULLS FIRST) AS k
  FROM digest_rows r JOIN digest_nodes_typed n
    ON r.node_id = n.node_id AND n.s IS NOT NULL AND n.s <= r.t AND (n.e IS NULL OR r.t < n.e)
  WHERE r.t IS NOT NULL
), digest_wire AS (
  SELECT CAST(epoch(t) AS BIGINT) AS ts, pick AS node_id,
         subsystem || '.' || sensor || '.' || "parameter" AS sensor_path,
         CASE WHEN value_hrf <> 'NA' AND coalesce("parameter", '') <> 'id'
                   AND regexp_full_match(value_hrf, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                   AND isfinite(TRY_CAST(value_hrf AS FLOAT))
              THEN TRY_CAST(value_hrf AS FLOAT) END AS value_hrf
  FROM digest_cover WHERE k = 1
), digest_facts AS (
  SELECT w.ts, n.vsn, w.sensor_path,
         CASE WHEN abs(CAST(w.value_hrf AS DOUBLE)) < 1e16
              THEN round(CAST(w.value_hrf AS DOUBLE), 2) END AS value_hrf,
         s.hrf_unit,
         CAST(round(n.lat, 2) AS DOUBLE) AS lat, CAST(round(n.lon, 2) AS DOUBLE) AS lon,
         n.community_area
  FROM digest_wire w
  LEFT JOIN node_registry n ON w.node_id = n.vsn
  LEFT JOIN sensor_registry s ON w.sensor_path = s.sensor_path
  WHERE w.sensor_path LIKE 'chemsense.%' OR w.sensor_path LIKE 'alphasense.opc_n2.pm%'
)
