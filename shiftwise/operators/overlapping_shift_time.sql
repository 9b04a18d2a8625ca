WITH covered AS (
    SELECT entry_id, worker_id, date, agency, epoch(date::TIMESTAMP) / 60 + in_minute AS start_at,
           epoch(date::TIMESTAMP) / 60 + out_minute + CASE WHEN out_minute < in_minute THEN 1440 ELSE 0 END AS end_at
    FROM shifts
    WHERE in_minute <> out_minute
), reached AS (
    SELECT *, max(end_at) OVER (PARTITION BY worker_id ORDER BY start_at, entry_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
    FROM covered
)
SELECT entry_id, worker_id, date, agency, (least(end_at, latest_end) - start_at)::INT AS overlap_minutes
FROM reached
WHERE latest_end > start_at
