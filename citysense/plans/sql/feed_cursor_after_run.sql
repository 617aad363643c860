-- The cursor a run from 2026-02-01T00:00:00Z saves: the greatest kept instant.
WITH {feed_instants}, k AS (
  SELECT t FROM feed_obs WHERE t > TIMESTAMP '2026-02-01 00:00:00'
), m AS (
  SELECT greatest(coalesce(max(t), TIMESTAMP '2026-02-01 00:00:00'),
                  TIMESTAMP '2026-02-01 00:00:00') AS cursor, count(*) AS n_kept
  FROM k
)
SELECT cursor, strftime(cursor, '%Y-%m-%dT%H:%M:%S') AS cursor_text, n_kept FROM m
