-- Start and end timestamps, paid time, week and month of every shift.
SELECT entry_id, worker_id, CAST(date AS TIMESTAMP) + to_minutes(in_minute) AS start_ts,
       CAST(date AS TIMESTAMP) + to_minutes(out_minute) + CASE WHEN out_minute < in_minute THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS end_ts,
       CAST(greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30)) AS INTEGER) AS paid_minutes, greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30)) / 60.0 AS daily_hours,
       date_trunc('week', date)::DATE AS week_start, CAST(weekofyear(date) AS INTEGER) AS week, strftime(date, '%Y-%m') AS month
FROM shifts
