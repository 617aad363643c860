-- Two ingest runs: the first sees pages fetched by 2026-02-15 and starts after
-- 2026-02-01; the second sees all pages and starts after the first run's last instant.
WITH {feed_instants}, r1 AS (
  SELECT * FROM feed_obs
  WHERE fetched_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00' AND t > TIMESTAMP '2026-02-01 00:00:00'
), c1 AS (
  SELECT coalesce(max(t), TIMESTAMP '2026-02-01 00:00:00') AS c FROM r1
), r2 AS (
  SELECT * FROM feed_obs, c1 WHERE t > c1.c
), k AS (
  SELECT 1 AS run, t, node_vsn, sensor_path, "value" FROM r1
  UNION ALL
  SELECT 2, t, node_vsn, sensor_path, "value" FROM r2
), m AS (
  SELECT run, CAST(floor(epoch(t)) AS BIGINT) AS ts, node_vsn AS node_id, sensor_path,
         "value" AS value_hrf FROM k
)
SELECT CAST(run AS INTEGER) AS run, ts, node_id, sensor_path, value_hrf,
       '{"ts": ' || CAST(ts AS VARCHAR) || ', "node_id": ' || CASE WHEN node_id IS NULL THEN 'null' ELSE '"' || array_to_string(list_transform(string_split(node_id, ''), lambda c:
         CASE WHEN c = '' THEN '' WHEN c = '"' THEN '\"' WHEN c = '\' THEN '\\'
              WHEN c = chr(10) THEN '\n' WHEN c = chr(13) THEN '\r' WHEN c = chr(9) THEN '\t'
              WHEN c = chr(8) THEN '\b' WHEN c = chr(12) THEN '\f'
              WHEN unicode(c) BETWEEN 32 AND 126 THEN c
              WHEN unicode(c) < 65536 THEN '\u' || lpad(lower(hex(unicode(c))), 4, '0')
              ELSE '\u' || lower(hex(55296 + ((unicode(c) - 65536) >> 10)))
                   || '\u' || lower(hex(56320 + ((unicode(c) - 65536) & 1023))) END), '') || '"' END
       || ', "sensor_path": ' || CASE WHEN sensor_path IS NULL THEN 'null' ELSE '"' || array_to_string(list_transform(string_split(sensor_path, ''), lambda c:
         CASE WHEN c = '' THEN '' WHEN c = '"' THEN '\"' WHEN c = '\' THEN '\\'
              WHEN c = chr(10) THEN '\n' WHEN c = chr(13) THEN '\r' WHEN c = chr(9) THEN '\t'
              WHEN c = chr(8) THEN '\b' WHEN c = chr(12) THEN '\f'
              WHEN unicode(c) BETWEEN 32 AND 126 THEN c
              WHEN unicode(c) < 65536 THEN '\u' || lpad(lower(hex(unicode(c))), 4, '0')
              ELSE '\u' || lower(hex(55296 + ((unicode(c) - 65536) >> 10)))
                   || '\u' || lower(hex(56320 + ((unicode(c) - 65536) & 1023))) END), '') || '"' END
       || ', "value_hrf": ' || CASE WHEN value_hrf IS NULL THEN 'null' ELSE '"' || array_to_string(list_transform(string_split(value_hrf, ''), lambda c:
         CASE WHEN c = '' THEN '' WHEN c = '"' THEN '\"' WHEN c = '\' THEN '\\'
              WHEN c = chr(10) THEN '\n' WHEN c = chr(13) THEN '\r' WHEN c = chr(9) THEN '\t'
              WHEN c = chr(8) THEN '\b' WHEN c = chr(12) THEN '\f'
              WHEN unicode(c) BETWEEN 32 AND 126 THEN c
              WHEN unicode(c) < 65536 THEN '\u' || lpad(lower(hex(unicode(c))), 4, '0')
              ELSE '\u' || lower(hex(55296 + ((unicode(c) - 65536) >> 10)))
                   || '\u' || lower(hex(56320 + ((unicode(c) - 65536) & 1023))) END), '') || '"' END || '}' AS message
FROM m
