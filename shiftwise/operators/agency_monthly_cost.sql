-- Monthly hours, overtime and billed cost per agency, stated directly:
-- the as-of wage and markup are correlated top-1 lookups per shift.
WITH s AS (
  SELECT sh.*,
         greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30)) AS m,
         date_trunc('week', sh.date)::DATE AS week_start,
         strftime(sh.date, '%Y-%m') AS month
  FROM shifts sh WHERE agency IS NOT NULL
), priced AS (
  SELECT s.*,
    coalesce((SELECT r.base_rate FROM wage_rates r
              WHERE r.worker_id = s.worker_id AND r.effective_date IS NOT NULL AND r.effective_date <= s.date
              ORDER BY r.effective_date DESC, r.rate_id DESC LIMIT 1), 16.00) AS base_rate,
    coalesce((SELECT am.markup FROM agency_markups am JOIN agencies a ON a.agency_id = am.agency_id
              WHERE a.name = s.agency AND am.effective_date <= s.date
              ORDER BY am.effective_date DESC, am.markup_id DESC LIMIT 1), 0) AS markup
  FROM s
), g AS (
  SELECT agency, month, sum(m) AS mins, sum(CAST(m AS DECIMAL(10,0)) * base_rate * (1 + markup)) AS x60
  FROM priced GROUP BY worker_id, week_start, agency, month
)
SELECT agency, month,
       sum(least(mins, 2400)) / 60.0 AS total_regular_hours,
       sum(greatest(mins - 2400, 0)) / 60.0 AS total_overtime_hours,
       sum(mins) / 60.0 AS total_hours,
       (((CAST(sum(x60) * 1000000 AS HUGEINT) * 10 + 3000000) // 6000000)::DECIMAL(38,2) * 0.01)::DECIMAL(38,2) AS total_cost,
       CASE WHEN sum(greatest(mins - 2400, 0)) >= 2400 THEN 'danger'
            WHEN sum(greatest(mins - 2400, 0)) > 0 THEN 'warning' ELSE '' END AS band
FROM g GROUP BY agency, month
