-- Coverage counts across the stored tables.
SELECT (SELECT count(*) FROM workers)::BIGINT AS registered_workers,
       (SELECT count(*) FROM workers w WHERE EXISTS (SELECT 1 FROM wage_rates r WHERE r.worker_id = w.worker_id))::BIGINT AS with_rate,
       (SELECT count(*) FROM workers w WHERE NOT EXISTS (SELECT 1 FROM wage_rates r WHERE r.worker_id = w.worker_id))::BIGINT AS without_rate,
       (SELECT count(DISTINCT worker_id) FROM shifts)::BIGINT AS workers_in_shifts,
       (SELECT count(*) FROM agencies)::BIGINT AS agencies, (SELECT count(*) FROM agency_markups)::BIGINT AS markup_rows
