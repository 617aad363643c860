-- Each digest reading's first failed publishing rule for project chicago, counted.
WITH n AS (
  SELECT node_id, vsn,
         try_strptime(start_timestamp, '%Y/%m/%d %H:%M:%S') AS s,
         try_strptime(end_timestamp, '%Y/%m/%d %H:%M:%S') AS e
  FROM digest_nodes WHERE project_id = 'chicago'
), r AS (
  SELECT node_id, try_strptime("timestamp", '%Y/%m/%d %H:%M:%S') AS t FROM digest_readings
), s AS (
  SELECT CASE
           WHEN t IS NULL THEN 'unparsed_time'
           WHEN NOT EXISTS (SELECT 1 FROM n WHERE n.node_id = r.node_id) THEN 'unlisted_node'
           WHEN NOT EXISTS (SELECT 1 FROM n WHERE n.node_id = r.node_id AND n.s IS NOT NULL
                            AND n.s <= r.t AND (n.e IS NULL OR r.t < n.e)) THEN 'outside_period'
           ELSE 'published' END AS status
  FROM r
), k(status) AS (
  VALUES ('unparsed_time'), ('unlisted_node'), ('outside_period'), ('published')
)
SELECT k.status, count(s.status) AS n_rows
FROM k LEFT JOIN s ON s.status = k.status
GROUP BY k.status
