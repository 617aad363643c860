-- Equipment flags from the upper-case letters inside [...] groups of the description.
WITH g AS (
  SELECT node_id, vsn, start_timestamp, description,
         coalesce(array_to_string(regexp_extract_all(description, '\[([^\[\]]*)\]', 1), '|'), '') AS b
  FROM digest_nodes
)
SELECT node_id, vsn, start_timestamp, description,
       contains(b, 'C') AS has_c, contains(b, 'A') AS has_a, contains(b, 'P') AS has_p
FROM g
