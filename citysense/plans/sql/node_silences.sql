-- Times between each node's reporting sessions, with the share of the archive that it covers.
WITH r AS (
  SELECT DISTINCT node_id, epoch(try_strptime("timestamp", '%Y/%m/%d %H:%M:%S')) AS t FROM digest_readings
), n AS (
  SELECT node_id, t, lead(t) OVER (PARTITION BY node_id ORDER BY t) AS after FROM r WHERE t IS NOT NULL
), g AS (
  SELECT node_id, t, after, after - t AS silence FROM n WHERE after - t > 1800
), c AS (
  SELECT node_id, sum(after - t) FILTER (after - t <= 1800) AS covered,
         (SELECT max(t) FROM n) - min(t) AS span, max(after - t) FILTER (after - t > 1800) AS longest
  FROM n GROUP BY node_id
), k AS (
  SELECT node_id, CASE WHEN span > 0 THEN coalesce(covered, 0) / span END AS covered_share, coalesce(longest, 0) AS longest FROM c
), o AS (
  SELECT *, row_number() OVER (ORDER BY covered_share NULLS LAST, longest DESC, node_id COLLATE "C") AS node_rank FROM k
)
SELECT o.node_id,
       CASE WHEN g.t IS NULL THEN 0 ELSE row_number() OVER (PARTITION BY o.node_id ORDER BY silence DESC, g.t) END AS silence_rank,
       make_timestamp(CAST(g.t * 1000000 AS BIGINT)) AS silence_start, make_timestamp(CAST(g.after * 1000000 AS BIGINT)) AS silence_end,
       CAST(silence AS BIGINT) AS silence_s, covered_share, node_rank
FROM o LEFT JOIN g USING (node_id)
