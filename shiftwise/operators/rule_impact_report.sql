-- Rates dated other than the hire date, or at another agency than the current one.
WITH t AS (
  SELECT r.*,
    coalesce((SELECT min(date) FROM shifts s WHERE s.worker_id = r.worker_id), DATE '2025-12-31') AS hire,
    coalesce((SELECT agency FROM shifts s WHERE s.worker_id = r.worker_id AND agency IS NOT NULL ORDER BY date DESC, entry_id DESC LIMIT 1),
             (SELECT agency FROM wage_rates x WHERE x.worker_id = r.worker_id AND agency IS NOT NULL ORDER BY rate_id LIMIT 1)) AS cur
  FROM wage_rates r
)
SELECT rate_id, worker_id, 'date' AS kind, strftime(effective_date, '%Y-%m-%d') AS old_value, strftime(hire, '%Y-%m-%d') AS new_value
FROM t WHERE effective_date IS DISTINCT FROM hire
UNION ALL
SELECT rate_id, worker_id, 'agency', agency, cur FROM t WHERE cur IS NOT NULL AND agency IS DISTINCT FROM cur
