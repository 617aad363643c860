-- Public names held by two or more registry nodes, with their message counts.
WITH {wire}, shared AS (
  SELECT vsn, count(*) AS n_nodes, list_sort(list(node_id)) AS node_ids
  FROM node_registry WHERE vsn IS NOT NULL GROUP BY vsn HAVING count(*) >= 2
)
SELECT s.vsn, s.n_nodes, s.node_ids,
       (SELECT count(*) FROM wire w WHERE w.node_id = s.vsn) AS n_messages
FROM shared s
