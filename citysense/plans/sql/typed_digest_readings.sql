-- Digest readings with epoch seconds, path, numeric value and time chunk.
WITH r AS (
  SELECT *, CAST(epoch(try_strptime("timestamp", '%Y/%m/%d %H:%M:%S')) AS BIGINT) AS ts
  FROM digest_readings
)
SELECT ts, node_id, subsystem, sensor, "parameter",
       subsystem || '.' || sensor || '.' || "parameter" AS sensor_path, value_raw, value_hrf,
       CASE WHEN value_hrf <> 'NA' AND coalesce("parameter", '') <> 'id'
                 AND regexp_full_match(value_hrf, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                 AND isfinite(TRY_CAST(value_hrf AS DOUBLE))
            THEN TRY_CAST(value_hrf AS DOUBLE) END AS value,
       CAST(floor(ts / 1800000) AS BIGINT) AS chunk
FROM r
