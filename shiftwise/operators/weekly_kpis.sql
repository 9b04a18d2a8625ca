-- Weekly totals over everyone and staffing figures over active workers.
WITH ww AS (
  SELECT worker_id, date_trunc('week', date)::DATE AS ws,
         sum(greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30))) AS m
  FROM shifts GROUP BY 1, 2
), t AS (SELECT ws, sum(m) AS t FROM ww GROUP BY ws),
a AS (
  SELECT ws, count(*) AS n, sum(m) AS s, max(m) AS mx, min(m) AS mn, sum(greatest(m - 2400, 0)) AS ot
  FROM ww WHERE worker_id IN (SELECT worker_id FROM workers WHERE is_active) GROUP BY ws
)
SELECT t.ws AS week_start, t.t / 60.0 AS total_hours, coalesce(p.t, 0) / 60.0 AS prev_total_hours,
       CASE WHEN coalesce(p.t, 0) = 0 THEN NULL ELSE 100.0 * (t.t - p.t) / p.t END AS change_pct,
       coalesce(a.n, 0)::BIGINT AS active_workers,
       CASE WHEN coalesce(a.n, 0) = 0 THEN 0.0 ELSE a.s / 60.0 / a.n END AS avg_hours_per_worker,
       coalesce(a.mx, 0) / 60.0 AS max_worker_hours, coalesce(a.mn, 0) / 60.0 AS min_worker_hours,
       coalesce(a.ot, 0) / 60.0 AS overtime_hours
FROM t LEFT JOIN t p ON p.ws = t.ws - INTERVAL 7 DAY LEFT JOIN a ON a.ws = t.ws
