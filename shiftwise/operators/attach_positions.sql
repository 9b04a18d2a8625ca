-- Position of every shift from the worker's lowest-id rate role.
SELECT s.entry_id, s.worker_id, s.date, s.agency,
       coalesce((SELECT role FROM wage_rates r WHERE r.worker_id = s.worker_id ORDER BY rate_id LIMIT 1), 'general labor') AS position
FROM shifts s
