-- Weeks strictly above 40 hours per worker.
SELECT worker_id, count(*) FILTER (WHERE m > 2400)::BIGINT AS overtime_weeks
FROM (SELECT worker_id, date_trunc('week', date) AS ws, sum(greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30))) AS m FROM shifts GROUP BY 1, 2) GROUP BY worker_id
