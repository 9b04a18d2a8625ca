-- Workers with shifts and no register row.
SELECT worker_id, count(*)::BIGINT AS shifts, min(date) AS first_date, max(date) AS last_date, sum(greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30))) / 60.0 AS hours
FROM shifts s WHERE NOT EXISTS (SELECT 1 FROM workers w WHERE w.worker_id = s.worker_id) GROUP BY worker_id
