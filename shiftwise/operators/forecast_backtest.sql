WITH worked AS (
    SELECT worker_id, date_trunc('week', date)::DATE AS week_start,
           sum(greatest(0, (out_minute - in_minute + 1440) % 1440 - coalesce(lunch_minutes, 30))) AS minutes
    FROM shifts GROUP BY 1, 2
), weeks AS (
    SELECT *, row_number() OVER (PARTITION BY worker_id ORDER BY week_start) - 1 AS k FROM worked
), lines AS (
    SELECT w.worker_id, w.week_start, w.k, any_value(w.minutes) AS actual, avg(e.minutes) AS mean_minutes,
           count(*) AS n, sum(e.minutes) AS total,
           sum(e.k * e.minutes) AS moment
    FROM weeks w JOIN weeks e ON e.worker_id = w.worker_id AND e.k < w.k
    GROUP BY w.worker_id, w.week_start, w.k
), predicted AS (
    -- slope = covariance / variance of the week numbers 0 .. n-1, times n * (n^2 - 1) to stay in whole numbers
    SELECT week_start, actual,
           CASE WHEN n = 1 THEN total
                ELSE total * (n * n - 1) + (12 * moment - 6 * (n - 1) * total) * (n + 1) / 2 END AS top,
           CASE WHEN n = 1 THEN 1 ELSE n * (n * n - 1) END AS bottom
    FROM lines
)
SELECT week_start, count(*) AS workers, avg(actual) / 60 AS mean_actual_hours,
       avg(abs(top / bottom - actual)) / 60 AS mean_abs_error,
       count(*) FILTER (top >= 2400 * bottom AND actual >= 2400) AS overtime_hit,
       count(*) FILTER (top < 2400 * bottom AND actual >= 2400) AS overtime_missed,
       count(*) FILTER (top >= 2400 * bottom AND actual < 2400) AS false_alarm
FROM predicted GROUP BY week_start
