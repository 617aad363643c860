-- Least-squares line from Plantower to Alphasense daily PM2.5 means, per node with both.
WITH v AS (
  SELECT node_id, CAST(try_strptime("timestamp", '%Y/%m/%d %H:%M:%S') AS DATE) AS day,
         subsystem || '.' || sensor || '.' || "parameter" AS path, CAST(value_hrf AS DOUBLE) AS v
  FROM digest_readings WHERE regexp_full_match(value_hrf, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
), p AS (
  SELECT node_id, day, avg(v) FILTER (path = 'plantower.pmx70.pm2_5_atm') AS x, avg(v) FILTER (path = 'alphasense.opc_n2.pm2_5') AS y
  FROM v WHERE day IS NOT NULL GROUP BY 1, 2
)
SELECT node_id, count(*) AS n_days,
       CASE WHEN count(*) >= 3 AND min(x) < max(x) THEN covar_pop(y, x) / var_pop(x) END AS slope,
       CASE WHEN count(*) >= 3 AND min(x) < max(x) THEN avg(y) - covar_pop(y, x) / var_pop(x) * avg(x) END AS intercept,
       CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN covar_pop(y, x) ** 2 / var_pop(x) / var_pop(y) END AS r2
FROM p WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY node_id
