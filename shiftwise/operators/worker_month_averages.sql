-- Mean hours per shift in December and November 2025.
SELECT worker_id,
       avg(greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30)) / 60.0) FILTER (WHERE date >= DATE '2025-12-01' AND date < DATE '2026-01-01') AS avg_hours_this_month,
       avg(greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30)) / 60.0) FILTER (WHERE date >= DATE '2025-11-01' AND date < DATE '2025-12-01') AS avg_hours_last_month
FROM shifts GROUP BY worker_id
