-- Observations of project chicago's landed pages with their parsed instant t
-- (shared as the CTE "feed_obs"): 'YYYY-MM-DDTHH:MM:SS' with an optional
-- fraction (microseconds kept) and an optional 'Z' or +-HH:MM offset; no offset
-- means UTC; other text gives NULL.
feed_elems AS (
  SELECT page_id, fetched_at, data[pos] AS o
  FROM (SELECT page_id, fetched_at, data, generate_subscripts(data, 1) AS pos
        FROM feed_pages WHERE project = 'chicago' AND data IS NOT NULL)
), feed_parts AS (
  SELECT page_id, fetched_at, o."timestamp" AS txt, o.node_vsn AS node_vsn, o.sensor_path AS sensor_path,
         o."value" AS "value",
         regexp_extract(o."timestamp", '^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$',
                        ['d', 'c', 'f', 'z']) AS p
  FROM feed_elems
), feed_obs AS (
  SELECT page_id, fetched_at, node_vsn, sensor_path, "value",
         CASE WHEN p.d <> '' THEN
           try_strptime(p.d || ' ' || p.c, '%Y-%m-%d %H:%M:%S')
           + to_microseconds(CASE WHEN p.f = '' THEN 0
                                  ELSE CAST(rpad(substr(p.f, 2, 6), 6, '0') AS BIGINT) END)
           - to_seconds(CASE WHEN p.z IN ('', 'Z') THEN 0
                             ELSE (CASE WHEN substr(p.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                                  * (CAST(substr(p.z, 2, 2) AS BIGINT) * 3600
                                     + CAST(substr(p.z, 5, 2) AS BIGINT) * 60) END)
         END AS t
  FROM feed_parts
)
