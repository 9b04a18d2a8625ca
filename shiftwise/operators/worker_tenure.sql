-- Hire date, last date and current agency, with ordered top-1 lookups.
WITH ids AS (SELECT worker_id FROM shifts UNION SELECT worker_id FROM wage_rates)
SELECT i.worker_id,
       coalesce((SELECT min(date) FROM shifts s WHERE s.worker_id = i.worker_id), DATE '2025-12-31') AS hire_date,
       (SELECT max(date) FROM shifts s WHERE s.worker_id = i.worker_id) AS last_date,
       coalesce((SELECT agency FROM shifts s WHERE s.worker_id = i.worker_id AND agency IS NOT NULL
                 ORDER BY date DESC, entry_id DESC LIMIT 1),
                (SELECT agency FROM wage_rates r WHERE r.worker_id = i.worker_id AND agency IS NOT NULL
                 ORDER BY rate_id LIMIT 1)) AS current_agency
FROM ids i
