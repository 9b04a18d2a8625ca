-- Morning and afternoon share of each worker's shifts.
SELECT worker_id, count(*)::BIGINT AS shifts, count(*) FILTER (WHERE in_minute < 720) / count(*) AS morning_ratio,
       count(*) FILTER (WHERE in_minute >= 720) / count(*) AS afternoon_ratio
FROM shifts GROUP BY worker_id
