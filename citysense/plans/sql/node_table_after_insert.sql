-- The node table after adding each absent digest node from its earliest installation row.
WITH c AS (
  SELECT node_id, vsn,
         CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN TRY_CAST(trim(lat) AS DECIMAL(9, 6)) END AS lat,
         CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN TRY_CAST(trim(lon) AS DECIMAL(9, 6)) END AS lon,
         CAST(NULL AS VARCHAR) AS community_area, description,
         row_number() OVER (PARTITION BY node_id
                            ORDER BY try_strptime(start_timestamp, '%Y/%m/%d %H:%M:%S') ASC NULLS LAST,
                                     vsn COLLATE "C" ASC NULLS FIRST,
                                     address COLLATE "C" ASC NULLS FIRST) AS r
  FROM digest_nodes WHERE node_id IS NOT NULL
)
SELECT node_id, vsn, lat, lon, community_area, description FROM node_registry
UNION ALL
SELECT node_id, vsn, lat, lon, community_area, description FROM c
WHERE r = 1 AND node_id NOT IN (SELECT node_id FROM node_registry)
