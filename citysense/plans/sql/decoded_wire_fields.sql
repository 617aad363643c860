-- Each readings message decoded into its typed fields.
WITH {wire}
SELECT "partition", "offset", ts, node_id, sensor_path, value_hrf FROM wire
