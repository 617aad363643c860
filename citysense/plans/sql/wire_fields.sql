-- Typed fields of every readings-topic message (shared by the queries below as
-- the CTE "wire"). Text is the UTF-8 payload with invalid bytes shown as U+FFFD
-- (the tables' invalid bytes are lone 0xFF bytes, which are never valid UTF-8,
-- so they are swapped for the bytes of U+FFFD before decoding); a payload
-- that is not one JSON object gives NULL fields; a repeated key counts at its
-- first occurrence; ts is an optional minus and digits; the value is the nearest
-- 32-bit float of a plain decimal number.
wire_text AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN value IS NULL THEN NULL
              WHEN try(decode(value)) IS NOT NULL THEN decode(value)
              ELSE decode(unhex(array_to_string(list_transform(
                     range(0, len(hex(value)) // 2),
                     lambda i: CASE WHEN substr(hex(value), 2 * i + 1, 2) IN ('FE', 'FF')
                                    THEN 'EFBFBD' ELSE substr(hex(value), 2 * i + 1, 2) END),
                     ''))) END AS payload
  FROM wire_messages WHERE topic = 'obs-stream'
), wire_json AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                 THEN payload END AS obj
  FROM wire_text
), wire_raw AS (
  SELECT "partition", "offset", "timestamp", value, payload,
         json_extract_string(obj, '$.ts') AS ts_text,
         json_extract_string(obj, '$.node_id') AS node_id,
         json_extract_string(obj, '$.sensor_path') AS sensor_path,
         json_extract_string(obj, '$.value_hrf') AS value_text
  FROM wire_json
), wire AS (
  SELECT "partition", "offset", "timestamp", value, payload,
         CASE WHEN regexp_full_match(ts_text, '-?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT) END AS ts,
         node_id, sensor_path,
         CASE WHEN regexp_full_match(value_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(value_text AS FLOAT))
              THEN TRY_CAST(value_text AS FLOAT) END AS value_hrf
  FROM wire_raw
), facts AS (
  SELECT w.ts, n.vsn, w.sensor_path,
         CASE WHEN abs(CAST(w.value_hrf AS DOUBLE)) < 1e16
              THEN round(CAST(w.value_hrf AS DOUBLE), 2) END AS value_hrf,
         s.hrf_unit,
         CAST(round(n.lat, 2) AS DOUBLE) AS lat, CAST(round(n.lon, 2) AS DOUBLE) AS lon,
         n.community_area
  FROM wire w
  LEFT JOIN node_registry n ON w.node_id = n.vsn
  LEFT JOIN sensor_registry s ON w.sensor_path = s.sensor_path
  WHERE w.ts IS NOT NULL
    AND (w.sensor_path LIKE 'chemsense.%' OR w.sensor_path LIKE 'alphasense.opc_n2.pm%')
)
