-- Backfill rows against streamed rows per node, sensor and UTC day.
WITH {wire}, {digest_facts}, a AS (
  SELECT vsn, sensor_path, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, count(*) AS n
  FROM digest_facts GROUP BY 1, 2, 3
), b AS (
  SELECT vsn, sensor_path, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, count(*) AS n
  FROM facts GROUP BY 1, 2, 3
)
SELECT coalesce(a.vsn, b.vsn) AS vsn, coalesce(a.sensor_path, b.sensor_path) AS sensor_path,
       coalesce(a.day, b.day) AS day, coalesce(a.n, 0) AS n_digest, coalesce(b.n, 0) AS n_stream,
       coalesce(a.n, 0) - coalesce(b.n, 0) AS difference
FROM a FULL JOIN b
  ON a.vsn IS NOT DISTINCT FROM b.vsn AND a.sensor_path IS NOT DISTINCT FROM b.sensor_path
 AND a.day = b.day
