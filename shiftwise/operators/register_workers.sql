-- Worker ids seen in shifts and not registered.
SELECT DISTINCT worker_id, NULL::VARCHAR AS name, true AS is_active FROM shifts
WHERE worker_id NOT IN (SELECT worker_id FROM workers)
