-- Distinct days and longest and shortest shift per worker.
SELECT worker_id, count(DISTINCT date)::BIGINT AS total_days_worked, max(greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30))) / 60.0 AS max_hours,
       min(greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30))) / 60.0 AS min_hours
FROM shifts GROUP BY worker_id
