-- Digest readings: the seven named columns, text kept as is.
SELECT "timestamp", node_id, subsystem, sensor, "parameter", value_raw, value_hrf
FROM digest_readings
