-- Up to ten inactive workers holding a rate at Northgate, lowest ids first.
SELECT worker_id, true AS is_active FROM workers w
WHERE NOT is_active AND EXISTS (SELECT 1 FROM wage_rates r WHERE r.worker_id = w.worker_id AND r.agency = 'Northgate')
ORDER BY worker_id LIMIT 10
