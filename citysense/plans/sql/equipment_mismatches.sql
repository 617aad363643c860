-- Digest nodes whose declared equipment differs from the subsystems they report.
WITH ranked AS (
  SELECT node_id, description,
         row_number() OVER (PARTITION BY node_id
                            ORDER BY try_strptime(start_timestamp, '%Y/%m/%d %H:%M:%S') DESC NULLS LAST,
                                     vsn COLLATE "C" ASC NULLS FIRST,
                                     description COLLATE "C" ASC NULLS FIRST) AS r
  FROM digest_nodes WHERE node_id IS NOT NULL
), flags AS (
  SELECT node_id,
         coalesce(array_to_string(regexp_extract_all(description, '\[([^\[\]]*)\]', 1), '|'), '') AS b
  FROM ranked WHERE r = 1
), seen AS (
  SELECT node_id, bool_or(subsystem = 'chemsense') AS seen_c, bool_or(subsystem = 'alphasense') AS seen_a,
         bool_or(subsystem = 'plantower') AS seen_p
  FROM digest_readings GROUP BY node_id
), j AS (
  SELECT f.node_id, contains(b, 'C') AS has_c, contains(b, 'A') AS has_a, contains(b, 'P') AS has_p,
         coalesce(s.seen_c, false) AS seen_c, coalesce(s.seen_a, false) AS seen_a,
         coalesce(s.seen_p, false) AS seen_p
  FROM flags f LEFT JOIN seen s USING (node_id)
)
SELECT * FROM j WHERE has_c <> seen_c OR has_a <> seen_a OR has_p <> seen_p
