-- Hours per worker and Monday-start week with the agencies worked, the
-- remaining hours to 40 and the alert.
WITH s AS (
  SELECT worker_id, agency, date_trunc('week', date)::DATE AS week_start,
         greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30)) AS m
  FROM shifts
)
SELECT worker_id, week_start, CAST(weekofyear(week_start) AS INTEGER) AS week, sum(m) / 60.0 AS total_hours,
       coalesce(string_agg(DISTINCT agency, ', ' ORDER BY agency), '') AS agencies,
       CAST(count(DISTINCT agency) AS INTEGER) AS agencies_worked,
       (2400 - sum(m)) / 60.0 AS remaining_hours,
       CASE WHEN sum(m) >= 2400 THEN 'Overtime' WHEN sum(m) >= 2100 THEN 'Approaching overtime' ELSE '' END AS alert
FROM s GROUP BY worker_id, week_start
