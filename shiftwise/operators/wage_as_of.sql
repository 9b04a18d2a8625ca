-- The base wage in force per shift and where it came from.
WITH m AS (
  SELECT s.entry_id,
         (SELECT struct_pack(rate := r.base_rate) FROM wage_rates r
          WHERE r.worker_id = s.worker_id AND r.effective_date IS NOT NULL AND r.effective_date <= s.date
          ORDER BY r.effective_date DESC, r.rate_id DESC LIMIT 1) AS hit
  FROM shifts s
)
SELECT entry_id, coalesce(hit.rate, 16.00)::DECIMAL(8,2) AS base_rate,
       CASE WHEN hit IS NULL THEN 'no_rate' WHEN hit.rate IS NULL THEN 'null_rate' ELSE 'matched' END AS rate_source
FROM m
