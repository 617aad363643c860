-- Hot 0.01-degree cells of each day (air temperature at least 1.0 above the day's mean)
-- grouped into 4-connected regions named by their smallest (lat, lon) cell.
WITH RECURSIVE {wire}, p AS (
  SELECT CAST(make_timestamp(w.ts * 1000000) AS DATE) AS day,
         CAST(round(n.lat, 2) AS DOUBLE) AS lat, CAST(round(n.lon, 2) AS DOUBLE) AS lon,
         round(CAST(w.value_hrf AS DOUBLE), 2) AS v
  FROM wire w JOIN node_registry n ON w.node_id = n.vsn
  WHERE w.sensor_path = 'metsense.thx20.temperature' AND w.ts IS NOT NULL
    AND w.value_hrf IS NOT NULL AND abs(CAST(w.value_hrf AS DOUBLE)) < 1e16
    AND n.lat IS NOT NULL AND n.lon IS NOT NULL
), cells AS (
  SELECT day, lat, lon, avg(v) AS m FROM p GROUP BY 1, 2, 3
), days AS (
  SELECT day, avg(v) AS dm FROM p GROUP BY 1
), hot AS (
  SELECT c.day, c.lat, c.lon, c.m - d.dm AS anomaly,
         CAST(round(c.lat * 100) AS BIGINT) AS ilat, CAST(round(c.lon * 100) AS BIGINT) AS ilon
  FROM cells c JOIN days d USING (day) WHERE c.m - d.dm >= 1.0
), edges AS (
  SELECT a.day, a.ilat AS alat, a.ilon AS alon, b.ilat AS blat, b.ilon AS blon
  FROM hot a JOIN hot b ON a.day = b.day
   AND ((a.ilat = b.ilat AND abs(a.ilon - b.ilon) = 1) OR (a.ilon = b.ilon AND abs(a.ilat - b.ilat) = 1))
), reach(day, alat, alon, blat, blon) AS (
  SELECT day, ilat, ilon, ilat, ilon FROM hot
  UNION
  SELECT r.day, r.alat, r.alon, e.blat, e.blon
  FROM reach r JOIN edges e ON r.day = e.day AND r.blat = e.alat AND r.blon = e.alon
), regions AS (
  SELECT day, alat, alon, min((blat, blon)) AS first, count(*) AS region_cells
  FROM reach GROUP BY 1, 2, 3
)
SELECT h.day, h.lat, h.lon, h.anomaly, CAST(g.first[1] AS DOUBLE) / 100 AS region_lat,
       CAST(g.first[2] AS DOUBLE) / 100 AS region_lon, g.region_cells
FROM hot h JOIN regions g ON g.day = h.day AND g.alat = h.ilat AND g.alon = h.ilon
