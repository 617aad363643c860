-- Digest sensor metadata with datasheet bounds as decimals under the table names.
SELECT ontology, subsystem, sensor, "parameter", hrf_unit,
       CASE WHEN regexp_full_match(trim(hrf_minval), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(trim(hrf_minval) AS DECIMAL(38, 18)) END AS hrf_min,
       CASE WHEN regexp_full_match(trim(hrf_maxval), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN TRY_CAST(trim(hrf_maxval) AS DECIMAL(38, 18)) END AS hrf_max,
       datasheet
FROM digest_sensors
