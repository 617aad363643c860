-- One row per element of each landed page's data list, with its 1-based position.
SELECT page_id, CAST(pos AS INTEGER) AS position, project,
       data[pos]."timestamp" AS "timestamp", data[pos].node_vsn AS node_vsn,
       data[pos].sensor_path AS sensor_path, data[pos]."value" AS "value"
FROM (SELECT page_id, project, data, generate_subscripts(data, 1) AS pos
      FROM feed_pages WHERE data IS NOT NULL)
