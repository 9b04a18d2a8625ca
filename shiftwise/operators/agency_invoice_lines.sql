-- Invoice lines per agency, month and worker with correlated as-of lookups.
WITH s AS (
  SELECT sh.*, strftime(sh.date, '%Y-%m') AS month, greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30)) AS m FROM shifts sh WHERE agency IS NOT NULL
), p AS (
  SELECT agency, month, worker_id, m,
    CAST(m AS DECIMAL(10,0))
    * coalesce((SELECT r.base_rate FROM wage_rates r
                WHERE r.worker_id = s.worker_id AND r.effective_date IS NOT NULL AND r.effective_date <= s.date
                ORDER BY r.effective_date DESC, r.rate_id DESC LIMIT 1), 16.00)
    * (1 + coalesce((SELECT am.markup FROM agency_markups am JOIN agencies a ON a.agency_id = am.agency_id
                     WHERE a.name = s.agency AND am.effective_date <= s.date
                     ORDER BY am.effective_date DESC, am.markup_id DESC LIMIT 1), 0)) AS x60
  FROM s
)
SELECT agency, month, worker_id, count(*)::BIGINT AS shifts, sum(m) / 60.0 AS hours,
       (((CAST(sum(x60) * 1000000 AS HUGEINT) * 10 + 3000000) // 6000000)::DECIMAL(38,2) * 0.01)::DECIMAL(38,2) AS cost
FROM p GROUP BY 1, 2, 3
