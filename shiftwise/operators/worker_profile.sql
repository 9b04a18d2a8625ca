-- Profile measures per worker, each computed on its own and joined.
WITH s AS (
  SELECT worker_id, date, in_minute,
         greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30)) / 60.0 AS h
  FROM shifts
), base AS (
  SELECT worker_id,
         avg(h) FILTER (WHERE date >= DATE '2025-12-01' AND date < DATE '2026-01-01') AS avg_hours_this_month,
         avg(h) FILTER (WHERE date >= DATE '2025-11-01' AND date < DATE '2025-12-01') AS avg_hours_last_month,
         avg(CASE WHEN in_minute < 720 THEN 1.0 ELSE 0.0 END) AS morning_ratio,
         count(DISTINCT date)::BIGINT AS total_days_worked, max(h) AS max_hours, min(h) AS min_hours
  FROM s GROUP BY worker_id
), wk AS (
  SELECT worker_id, count(*) FILTER (WHERE wh > 40)::BIGINT AS overtime_weeks
  FROM (SELECT worker_id, date_trunc('week', date) AS ws, sum(h) AS wh FROM s GROUP BY 1, 2) GROUP BY worker_id
), d AS (SELECT DISTINCT worker_id, date FROM shifts),
runs AS (
  SELECT worker_id, date - CAST(row_number() OVER (PARTITION BY worker_id ORDER BY date) AS INTEGER) AS island FROM d
), st AS (
  SELECT worker_id, max(c)::BIGINT AS longest_streak FROM (SELECT worker_id, island, count(*) AS c FROM runs GROUP BY 1, 2)
  GROUP BY worker_id
)
SELECT b.worker_id, avg_hours_this_month, avg_hours_last_month, morning_ratio, 1 - morning_ratio AS afternoon_ratio,
       total_days_worked, max_hours, min_hours, overtime_weeks, longest_streak
FROM base b JOIN wk USING (worker_id) JOIN st USING (worker_id)
