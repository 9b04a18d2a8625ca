-- Workers ranked active first, then by id.
SELECT row_number() OVER (ORDER BY is_active DESC, worker_id)::BIGINT AS rank, worker_id, name, is_active FROM workers
