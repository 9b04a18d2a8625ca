-- Worker-weeks ranked by remaining hours, then worker id without case, then id, then week.
WITH w AS (
  SELECT worker_id, date_trunc('week', date)::DATE AS week_start,
         sum(greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30))) AS m
  FROM shifts GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY (2400 - m), lower(worker_id), worker_id, week_start)::BIGINT AS rank,
       worker_id, week_start, m / 60.0 AS total_hours, (2400 - m) / 60.0 AS remaining_hours
FROM w
