-- Least-squares line of weekly minutes on the week index, evaluated at n,
-- written with the textbook slope and intercept sums.
WITH w AS (
  SELECT worker_id, date_trunc('week', date)::DATE AS ws,
         sum(greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30))) AS y
  FROM shifts GROUP BY worker_id, ws
), x AS (
  SELECT worker_id, y, row_number() OVER (PARTITION BY worker_id ORDER BY ws) - 1 AS x FROM w
), g AS (
  SELECT worker_id, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * y) AS sxy, sum(x * x) AS sxx FROM x GROUP BY worker_id
), p AS (
  SELECT worker_id, n,
    CASE WHEN n = 1 THEN sy::DOUBLE ELSE
      (sy - ((n * sxy - sx * sy)::DOUBLE / (n * sxx - sx * sx)) * sx) / n
      + ((n * sxy - sx * sy)::DOUBLE / (n * sxx - sx * sx)) * n END AS pred_min
  FROM g
)
SELECT worker_id, n AS n_weeks, round(pred_min / 60.0, 2) AS predicted_hours, pred_min / 60.0 >= 40 - 1e-9 AS overtime_risk
FROM p
