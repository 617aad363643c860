-- Air-quality readings with a time, rounded, with node location and sensor unit.
WITH {wire}
SELECT ts, vsn, sensor_path, value_hrf, hrf_unit, lat, lon, community_area FROM facts
