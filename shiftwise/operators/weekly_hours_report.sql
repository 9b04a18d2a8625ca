WITH weeks AS (
    SELECT worker_id, date_trunc('week', date)::DATE AS week_start,
           sum(greatest(0, (out_minute - in_minute + 1440) % 1440 - coalesce(lunch_minutes, 30))) AS minutes
    FROM shifts GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY lower(worker_id), worker_id, week_start) AS rank, worker_id, is_active,
       week_start, minutes / 60 AS total_hours, 40 - minutes / 60 AS remaining_hours
FROM weeks LEFT JOIN workers USING (worker_id)
