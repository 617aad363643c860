-- Enriched rows per non-empty time chunk of 1800000 seconds.
WITH {wire}
SELECT CAST(floor(ts / 1800000) AS BIGINT) AS chunk,
       CAST(floor(ts / 1800000) AS BIGINT) * 1800000 AS chunk_start,
       CAST(floor(ts / 1800000) AS BIGINT) * 1800000 + 1800000 AS chunk_end,
       count(*) AS n_rows
FROM facts GROUP BY 1
