-- Regular and overtime hours per worker, week, agency and month.
SELECT worker_id, date_trunc('week', date)::DATE AS week_start, agency, strftime(date, '%Y-%m') AS month,
       least(sum(greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30))), 2400) / 60.0 AS regular_hours, greatest(sum(greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30))) - 2400, 0) / 60.0 AS overtime_hours
FROM shifts WHERE agency IS NOT NULL GROUP BY 1, 2, 3, 4
