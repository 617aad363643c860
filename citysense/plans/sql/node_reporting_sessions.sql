-- Reporting sessions per node: a gap of more than 1800 seconds starts a new one.
WITH r AS (
  SELECT node_id, try_strptime("timestamp", '%Y/%m/%d %H:%M:%S') AS t
  FROM digest_readings
), f AS (
  SELECT node_id, t,
         CASE WHEN lag(t) OVER (PARTITION BY node_id ORDER BY t) IS NULL
                OR epoch(t) - epoch(lag(t) OVER (PARTITION BY node_id ORDER BY t)) > 1800
              THEN 1 ELSE 0 END AS brk
  FROM r WHERE t IS NOT NULL
), g AS (
  SELECT node_id, t, sum(brk) OVER (PARTITION BY node_id ORDER BY t) AS sid
  FROM f
)
SELECT node_id, min(t) AS session_start, max(t) AS session_end, count(*) AS n_readings
FROM g GROUP BY node_id, sid
