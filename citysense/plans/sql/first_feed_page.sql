-- The first 5000 distinct observations at or after 2026-02-01T00:00:00Z, in order.
WITH {feed_instants}, d AS (
  SELECT DISTINCT t, node_vsn, sensor_path, "value" FROM feed_obs
  WHERE t IS NOT NULL AND t >= TIMESTAMP '2026-02-01 00:00:00'
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY t, node_vsn COLLATE "C" NULLS FIRST,
                                 sensor_path COLLATE "C" NULLS FIRST,
                                 "value" COLLATE "C" NULLS FIRST) AS INTEGER) AS rank,
         CAST(floor(epoch(t)) AS BIGINT) AS ts, node_vsn, sensor_path, "value"
  FROM d
)
SELECT * FROM r WHERE rank <= 5000
