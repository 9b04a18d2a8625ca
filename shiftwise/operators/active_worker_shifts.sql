-- Shifts of workers registered as active.
SELECT entry_id, worker_id FROM shifts s WHERE EXISTS (SELECT 1 FROM workers w WHERE w.worker_id = s.worker_id AND w.is_active)
