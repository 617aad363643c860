-- The ten nodes with the most messages that carry a time.
WITH {wire}, c AS (
  SELECT node_id, count(*) AS n_messages FROM wire
  WHERE ts IS NOT NULL AND node_id IS NOT NULL GROUP BY node_id
)
SELECT CAST(row_number() OVER (ORDER BY n_messages DESC, node_id) AS INTEGER) AS rank,
       node_id, n_messages
FROM c ORDER BY rank LIMIT 10
