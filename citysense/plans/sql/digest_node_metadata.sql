-- Digest node metadata with decimal coordinates and parsed installation times.
SELECT node_id, project_id, vsn, address,
       CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(trim(lat) AS DECIMAL(9, 6)) END AS lat,
       CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(trim(lon) AS DECIMAL(9, 6)) END AS lon,
       description,
       try_strptime(start_timestamp, '%Y/%m/%d %H:%M:%S') AS start_timestamp,
       try_strptime(end_timestamp, '%Y/%m/%d %H:%M:%S') AS end_timestamp
FROM digest_nodes
