-- Observed agencies x observed months with cost and hours, zeros in the gaps.
WITH s AS (
  SELECT sh.*, date_trunc('week', sh.date)::DATE AS ws, strftime(sh.date, '%Y-%m') AS month,
         greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30)) AS m
  FROM shifts sh WHERE agency IS NOT NULL
), p AS (
  SELECT worker_id, ws, agency, month, m,
    CAST(m AS DECIMAL(10,0))
    * coalesce((SELECT r.base_rate FROM wage_rates r
                WHERE r.worker_id = s.worker_id AND r.effective_date IS NOT NULL AND r.effective_date <= s.date
                ORDER BY r.effective_date DESC, r.rate_id DESC LIMIT 1), 16.00)
    * (1 + coalesce((SELECT am.markup FROM agency_markups am JOIN agencies a ON a.agency_id = am.agency_id
                     WHERE a.name = s.agency AND am.effective_date <= s.date
                     ORDER BY am.effective_date DESC, am.markup_id DESC LIMIT 1), 0)) AS x60
  FROM s
), g AS (SELECT agency, month, sum(m) AS m, sum(x60) AS x60 FROM p GROUP BY worker_id, ws, agency, month),
am AS (SELECT agency, month, sum(least(m, 2400)) AS r, sum(greatest(m - 2400, 0)) AS o, sum(x60) AS x60 FROM g GROUP BY 1, 2),
grid AS (SELECT a.agency, mo.month FROM (SELECT DISTINCT agency FROM am) a, (SELECT DISTINCT month FROM am) mo)
SELECT grid.agency, grid.month,
       (((CAST(coalesce(x60, 0) * 1000000 AS HUGEINT) * 10 + 3000000) // 6000000)::DECIMAL(38,2) * 0.01)::DECIMAL(38,2) AS total_cost,
       coalesce(r, 0) / 60.0 AS regular_hours, coalesce(o, 0) / 60.0 AS overtime_hours
FROM grid LEFT JOIN am USING (agency, month)
