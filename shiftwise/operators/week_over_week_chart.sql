-- Regular and overtime hours per week against the week seven days earlier.
WITH ww AS (
  SELECT worker_id, date_trunc('week', date)::DATE AS ws,
         sum(greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30))) AS m
  FROM shifts GROUP BY 1, 2
), w AS (
  SELECT ws, sum(least(m, 2400)) AS r, sum(greatest(m - 2400, 0)) AS o FROM ww GROUP BY ws
), j AS (
  SELECT w.ws, w.r, w.o, coalesce(p.r, 0) AS pr, coalesce(p.o, 0) AS po
  FROM w LEFT JOIN w p ON p.ws = w.ws - INTERVAL 7 DAY
), k AS (
  SELECT *, CASE WHEN pr + po = 0 THEN 0.0 ELSE 100.0 * ((r + o) - (pr + po)) / (pr + po) END AS change_pct,
         CASE WHEN r + o = 0 THEN 0.0 ELSE 100.0 * o / (r + o) END AS overtime_pct
  FROM j
)
SELECT ws AS week_start, r / 60.0 AS regular_hours, o / 60.0 AS overtime_hours, (r + o) / 60.0 AS total_hours,
       pr / 60.0 AS prev_regular_hours, po / 60.0 AS prev_overtime_hours, (pr + po) / 60.0 AS prev_total_hours,
       change_pct, overtime_pct,
       CASE WHEN overtime_pct < 10 THEN 'low' WHEN overtime_pct < 25 THEN 'medium' ELSE 'high' END AS overtime_band,
       CASE WHEN abs(change_pct) < 5 THEN 'flat' WHEN change_pct > 0 THEN 'up' ELSE 'down' END AS trend
FROM k
