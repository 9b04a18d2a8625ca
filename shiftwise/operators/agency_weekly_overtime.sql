-- Workers, hours and overtime per agency and week, capping each worker per agency-week.
WITH g AS (
  SELECT agency, date_trunc('week', date)::DATE AS week_start, worker_id,
         sum(greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30))) AS h
  FROM shifts WHERE agency IS NOT NULL GROUP BY 1, 2, 3
)
SELECT agency, week_start, count(*)::BIGINT AS workers, sum(h) / 60.0 AS hours,
       sum(greatest(h - 2400, 0)) / 60.0 AS overtime_hours, count(*) FILTER (WHERE h > 2400)::BIGINT AS workers_over_cap
FROM g GROUP BY 1, 2
