-- Per UTC day of ts: how late readings reached the broker.
WITH {wire}, r AS (
  SELECT CAST(make_timestamp(ts * 1000000) AS DATE) AS day, epoch_us("timestamp") / 1e6 - ts AS late
  FROM wire WHERE ts IS NOT NULL
)
SELECT day, count(*) AS n_messages, count(*) FILTER (WHERE late > 600) AS n_late,
       count(*) FILTER (WHERE late < 0) AS n_early, max(late) AS max_lateness_s
FROM r GROUP BY day
