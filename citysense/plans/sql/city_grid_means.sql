-- Daily PM2.5 of every grid cell: measured, and estimated from the other cells by 1 / distance².
WITH {wire}, h AS (
  SELECT CAST(round(lat * 100) AS INT) AS y, CAST(round(lon * 100) AS INT) AS x, CAST(floor(ts / 3600) AS BIGINT) AS hour, avg(value_hrf) AS v
  FROM facts WHERE sensor_path = 'alphasense.opc_n2.pm2_5' AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
), m AS (
  SELECT DATE '1970-01-01' + CAST(hour // 24 AS INTEGER) AS day, y, x, avg(v) AS v FROM h
  WHERE v IS NOT NULL AND y BETWEEN 4165 AND 4201 AND x BETWEEN -8793 AND -8753 GROUP BY ALL
), g AS (
  SELECT day, y, x FROM (SELECT DISTINCT day FROM m), (SELECT unnest(range(4165, 4202)) AS y), (SELECT unnest(range(-8793, -8752)) AS x)
), w AS (
  SELECT g.day, g.y, g.x, m.v, pow(asin(sqrt(pow(sin(radians((m.y - g.y) / 100) / 2), 2)
         + cos(radians(g.y / 100)) * cos(radians(m.y / 100)) * pow(sin(radians((m.x - g.x) / 100) / 2), 2))), -2) AS weight
  FROM g JOIN m ON g.day = m.day AND (g.y, g.x) <> (m.y, m.x)
), e AS (SELECT day, y, x, sum(v * weight) / sum(weight) AS estimated FROM w GROUP BY ALL)
SELECT g.day, g.y / 100 AS lat, g.x / 100 AS lon, m.v AS measured, e.estimated, coalesce(m.v, e.estimated) AS pm25
FROM g LEFT JOIN m USING (day, y, x) LEFT JOIN e USING (day, y, x)
