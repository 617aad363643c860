-- Payloads held by two or more messages.
WITH {wire}
SELECT any_value(payload) AS payload, count(*) AS copies,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM wire WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
