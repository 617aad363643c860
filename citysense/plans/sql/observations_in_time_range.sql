-- Enriched rows with ts in [1768000000, 1769500000).
WITH {wire}
SELECT ts, vsn, sensor_path, value_hrf, hrf_unit, lat, lon, community_area
FROM facts WHERE ts >= 1768000000 AND ts < 1769500000
