-- Archive and stream observations; a measurement in both comes from the archive, equal rows once.
WITH {wire}, {digest_facts}, a AS (
  SELECT DISTINCT ts, vsn, sensor_path, value_hrf, hrf_unit, lat, lon, community_area FROM digest_facts WHERE vsn IS NOT NULL
), s AS (
  SELECT DISTINCT ts, vsn, sensor_path, value_hrf, hrf_unit, lat, lon, community_area FROM facts WHERE vsn IS NOT NULL
)
SELECT *, 'archive' AS source FROM a
UNION ALL SELECT *, 'stream' FROM s WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.ts = s.ts AND a.vsn = s.vsn AND a.sensor_path = s.sensor_path)
UNION ALL SELECT ts, vsn, sensor_path, value_hrf, hrf_unit, lat, lon, community_area, 'archive' FROM digest_facts WHERE vsn IS NULL
UNION ALL SELECT ts, vsn, sensor_path, value_hrf, hrf_unit, lat, lon, community_area, 'stream' FROM facts WHERE vsn IS NULL
