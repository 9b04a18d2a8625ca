-- Every shift with its paid hours and length band.
SELECT entry_id, worker_id, date, greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30)) / 60.0 AS daily_hours,
       CASE WHEN greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30)) >= 600 THEN 'danger' WHEN greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30)) >= 480 THEN 'warning' ELSE '' END AS band
FROM shifts
