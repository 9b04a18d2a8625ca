-- Cost of every shift with correlated top-1 lookups of the as-of wage and markup.
WITH s AS (
  SELECT sh.*, greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30)) AS paid_minutes
  FROM shifts sh
), priced AS (
  SELECT entry_id, paid_minutes,
    coalesce((SELECT r.base_rate FROM wage_rates r
              WHERE r.worker_id = s.worker_id AND r.effective_date IS NOT NULL AND r.effective_date <= s.date
              ORDER BY r.effective_date DESC, r.rate_id DESC LIMIT 1), 16.00)::DECIMAL(8,2) AS base_rate,
    coalesce((SELECT am.markup FROM agency_markups am JOIN agencies a ON a.agency_id = am.agency_id
              WHERE a.name = s.agency AND am.effective_date <= s.date
              ORDER BY am.effective_date DESC, am.markup_id DESC LIMIT 1), 0)::DECIMAL(6,4) AS markup
  FROM s
)
SELECT entry_id, paid_minutes, base_rate, markup,
       (CAST(paid_minutes AS DECIMAL(10,0)) * base_rate * (1 + markup))::DECIMAL(38,6) AS cost_x60,
       (((CAST((CAST(paid_minutes AS DECIMAL(10,0)) * base_rate * (1 + markup)) * 1000000 AS HUGEINT) * 10 + 3000000)
          // 6000000)::DECIMAL(38,2) * 0.01)::DECIMAL(38,2) AS cost
FROM priced
