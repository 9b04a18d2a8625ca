WITH minutes AS (
    SELECT DISTINCT worker_id, unnest(generate_series(
        date::TIMESTAMP + to_minutes(in_minute),
        date::TIMESTAMP + to_minutes(out_minute - 1 + CASE WHEN out_minute < in_minute THEN 1440 ELSE 0 END),
        INTERVAL 1 MINUTE)) AS minute
    FROM shifts
    WHERE in_minute <> out_minute
), per_minute AS (
    SELECT minute, count(*) AS n FROM minutes GROUP BY minute
), peaks AS (
    SELECT date_trunc('hour', minute) AS hour_start, max(n) AS peak_workers, sum(n)::BIGINT AS worked_minutes
    FROM per_minute GROUP BY 1
)
SELECT hour_start, count(DISTINCT worker_id) AS workers, any_value(peak_workers) AS peak_workers,
       any_value(worked_minutes) AS worked_minutes
FROM minutes JOIN peaks ON date_trunc('hour', minute) = hour_start
GROUP BY hour_start
