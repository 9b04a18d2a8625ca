-- Hours of each worker in the greatest week with data.
WITH s AS (
  SELECT worker_id, date_trunc('week', date)::DATE AS week_start,
         greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30)) AS m
  FROM shifts
)
SELECT worker_id, week_start, sum(m) / 60.0 AS total_hours, week_start <> DATE '2025-12-29' AS week_auto_selected
FROM s WHERE week_start = (SELECT max(week_start) FROM s) GROUP BY 1, 2
