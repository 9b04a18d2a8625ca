SELECT worker_id, strftime(date, '%Y-%m') AS month, count(*) AS shifts,
       sum(greatest(0, (out_minute - in_minute + 1440) % 1440 - coalesce(lunch_minutes, 30))) / 60 AS hours,
       min(date) AS first_date, max(date) AS last_date, any_value(first_rate_date) AS first_rate_date
FROM shifts JOIN (SELECT worker_id, min(effective_date) AS first_rate_date FROM wage_rates GROUP BY worker_id)
USING (worker_id)
WHERE date < first_rate_date
GROUP BY 1, 2
