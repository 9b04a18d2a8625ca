-- Active workers' weekly summary for the latest week.
WITH s AS (
  SELECT sh.*, date_trunc('week', date)::DATE AS week_start, greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30)) AS m FROM shifts sh
  WHERE worker_id IN (SELECT worker_id FROM workers WHERE is_active)
)
SELECT worker_id, week_start, sum(m) / 60.0 AS total_hours,
       coalesce(string_agg(DISTINCT agency, ', ' ORDER BY agency), '') AS agencies, (2400 - sum(m)) / 60.0 AS remaining_hours,
       CASE WHEN sum(m) >= 2400 THEN 'Overtime' WHEN sum(m) >= 2100 THEN 'Approaching overtime' ELSE '' END AS alert
FROM s WHERE week_start = (SELECT max(week_start) FROM s) GROUP BY worker_id, week_start
