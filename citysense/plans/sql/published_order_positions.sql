-- Digest readings numbered in publishing order: time (unparsable last), then the texts.
SELECT row_number() OVER (
         ORDER BY try_strptime("timestamp", '%Y/%m/%d %H:%M:%S') ASC NULLS LAST,
                  "timestamp" COLLATE "C" NULLS FIRST, node_id COLLATE "C" NULLS FIRST,
                  subsystem COLLATE "C" NULLS FIRST, sensor COLLATE "C" NULLS FIRST,
                  "parameter" COLLATE "C" NULLS FIRST, value_raw COLLATE "C" NULLS FIRST,
                  value_hrf COLLATE "C" NULLS FIRST) AS seq,
       "timestamp", node_id, subsystem, sensor, "parameter", value_raw, value_hrf
FROM digest_readings
