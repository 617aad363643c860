-- The digest's published air-quality readings as observation rows.
WITH {digest_facts}
SELECT ts, vsn, sensor_path, value_hrf, hrf_unit, lat, lon, community_area FROM digest_facts
