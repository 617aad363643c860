-- Readings of project chicago that meet the publishing rules, numbered in publishing order.
WITH n AS (
  SELECT node_id, try_strptime(start_timestamp, '%Y/%m/%d %H:%M:%S') AS s,
         try_strptime(end_timestamp, '%Y/%m/%d %H:%M:%S') AS e
  FROM digest_nodes WHERE project_id = 'chicago'
), r AS (
  SELECT *, try_strptime("timestamp", '%Y/%m/%d %H:%M:%S') AS t FROM digest_readings
)
SELECT row_number() OVER (
         ORDER BY t, "timestamp" COLLATE "C" NULLS FIRST, node_id COLLATE "C" NULLS FIRST,
                  subsystem COLLATE "C" NULLS FIRST, sensor COLLATE "C" NULLS FIRST,
                  "parameter" COLLATE "C" NULLS FIRST, value_raw COLLATE "C" NULLS FIRST,
                  value_hrf COLLATE "C" NULLS FIRST) AS seq,
       "timestamp", node_id, subsystem, sensor, "parameter", value_raw, value_hrf
FROM r
WHERE EXISTS (SELECT 1 FROM n WHERE n.node_id = r.node_id AND n.s <= r.t AND (n.e IS NULL OR r.t < n.e))
