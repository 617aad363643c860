-- Per sending node: messages with a time, first and last time, distinct paths.
WITH {wire}
SELECT node_id, count(*) AS n_messages, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT sensor_path) AS n_paths
FROM wire WHERE ts IS NOT NULL GROUP BY node_id
