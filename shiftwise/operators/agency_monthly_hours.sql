-- Regular, overtime and total hours per agency and month.
WITH g AS (
  SELECT agency, strftime(date, '%Y-%m') AS month, sum(greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30))) AS m
  FROM shifts WHERE agency IS NOT NULL GROUP BY worker_id, date_trunc('week', date), agency, strftime(date, '%Y-%m')
)
SELECT agency, month, sum(least(m, 2400)) / 60.0 AS total_regular_hours, sum(greatest(m - 2400, 0)) / 60.0 AS total_overtime_hours,
       sum(m) / 60.0 AS total_hours
FROM g GROUP BY agency, month
