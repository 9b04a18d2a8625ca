-- Each worker's weekly hours numbered in week order.
SELECT worker_id, week_start, CAST(row_number() OVER (PARTITION BY worker_id ORDER BY week_start) AS INTEGER) AS week_no,
       hours
FROM (SELECT worker_id, date_trunc('week', date)::DATE AS week_start, sum(greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30))) / 60.0 AS hours FROM shifts GROUP BY 1, 2)
