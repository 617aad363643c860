-- Hourly PM2.5 air-quality index and category per 0.01-degree cell.
WITH {wire}, c AS (
  SELECT lat, lon, CAST(floor(ts / 3600) * 3600 AS BIGINT) AS hour_start,
         count(value_hrf) AS n_values, avg(value_hrf) AS pm25_mean
  FROM facts
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND sensor_path = 'alphasense.opc_n2.pm2_5'
  GROUP BY 1, 2, 3 HAVING avg(value_hrf) IS NOT NULL
), t AS (
  SELECT *, floor(round(pm25_mean * 10, 6)) / 10 AS pm25_truncated FROM c
), b(c_lo, c_hi, i_lo, i_hi, category) AS (
  VALUES (0.0, 9.0, 0, 50, 'Good'), (9.1, 35.4, 51, 100, 'Moderate'),
         (35.5, 55.4, 101, 150, 'Unhealthy for Sensitive Groups'),
         (55.5, 125.4, 151, 200, 'Unhealthy'), (125.5, 225.4, 201, 300, 'Very Unhealthy'),
         (225.5, 325.4, 301, 500, 'Hazardous')
)
SELECT t.lat, t.lon, t.hour_start, t.n_values, t.pm25_mean, t.pm25_truncated,
       CASE WHEN t.pm25_truncated < 0 THEN NULL
            WHEN t.pm25_truncated > 325.4 THEN 500
            ELSE (SELECT CAST(round((b.i_hi - b.i_lo) / (b.c_hi - b.c_lo) * (t.pm25_truncated - b.c_lo)
                                    + b.i_lo) AS INTEGER)
                  FROM b WHERE t.pm25_truncated <= b.c_hi ORDER BY b.c_hi LIMIT 1) END AS aqi,
       CASE WHEN t.pm25_truncated < 0 THEN NULL
            WHEN t.pm25_truncated > 325.4 THEN 'Hazardous'
            ELSE (SELECT b.category FROM b WHERE t.pm25_truncated <= b.c_hi ORDER BY b.c_hi LIMIT 1)
       END AS category
FROM t
