-- Digest readings before, inside and after the closed publishing window of chicago.complete.
WITH w AS (
  SELECT try_strptime(data_start_date, '%Y/%m/%d %H:%M:%S') AS s,
         coalesce(try_strptime(data_end_date, '%Y/%m/%d %H:%M:%S'),
                  try_strptime(creation_date, '%Y/%m/%d %H:%M:%S')) AS e
  FROM digest_provenance WHERE project_id = 'chicago.complete'
  ORDER BY s LIMIT 1
), r AS (
  SELECT try_strptime("timestamp", '%Y/%m/%d %H:%M:%S') AS t FROM digest_readings
)
SELECT count(*) FILTER (WHERE t < s) AS n_before,
       count(*) FILTER (WHERE t >= s AND t <= e) AS n_inside,
       count(*) FILTER (WHERE t > e) AS n_after,
       count(*) FILTER (WHERE t IS NULL) AS n_unparsed
FROM r, w
