-- Cost and hours per month and agency, per month, and overall.
WITH s AS (
  SELECT sh.*, strftime(sh.date, '%Y-%m') AS month,
         greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30)) AS m
  FROM shifts sh WHERE agency IS NOT NULL
), p AS (
  SELECT month, agency, m,
    CAST(m AS DECIMAL(10,0))
    * coalesce((SELECT r.base_rate FROM wage_rates r
                WHERE r.worker_id = s.worker_id AND r.effective_date IS NOT NULL AND r.effective_date <= s.date
                ORDER BY r.effective_date DESC, r.rate_id DESC LIMIT 1), 16.00)
    * (1 + coalesce((SELECT am.markup FROM agency_markups am JOIN agencies a ON a.agency_id = am.agency_id
                     WHERE a.name = s.agency AND am.effective_date <= s.date
                     ORDER BY am.effective_date DESC, am.markup_id DESC LIMIT 1), 0)) AS x60
  FROM s
), g AS (
  SELECT 'agency' AS level, month, agency, sum(m) AS m, sum(x60) AS x60 FROM p GROUP BY month, agency
  UNION ALL SELECT 'month', month, NULL, sum(m), sum(x60) FROM p GROUP BY month
  UNION ALL SELECT 'all', NULL, NULL, sum(m), sum(x60) FROM p
)
SELECT level, month, agency, m / 60.0 AS total_hours,
       (((CAST(x60 * 1000000 AS HUGEINT) * 10 + 3000000) // 6000000)::DECIMAL(38,2) * 0.01)::DECIMAL(38,2) AS total_cost
FROM g
