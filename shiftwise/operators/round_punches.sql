-- Punches rounded to the nearest quarter hour (halves up) and the paid time between them.
WITH r AS (
  SELECT entry_id, date, lunch_minutes,
         CAST(floor((2 * in_minute + 15) / 30.0) * 15 AS INTEGER) AS s,
         CASE WHEN out_minute < in_minute THEN 1440 ELSE 0 END + CAST(floor((2 * out_minute + 15) / 30.0) * 15 AS INTEGER) AS e
  FROM shifts
)
SELECT entry_id, CAST(date AS TIMESTAMP) + to_minutes(s) AS start_ts, CAST(date AS TIMESTAMP) + to_minutes(e) AS end_ts,
       CAST(greatest(0, e - s - coalesce(lunch_minutes, 30)) AS INTEGER) AS paid_minutes
FROM r
