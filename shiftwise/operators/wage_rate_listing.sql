-- Rates of active workers with shifts, by worker then newest date.
SELECT row_number() OVER (ORDER BY worker_id, effective_date DESC NULLS LAST, rate_id)::BIGINT AS rank,
       rate_id, worker_id, base_rate, role, agency, markup, effective_date
FROM wage_rates r
WHERE worker_id IN (SELECT worker_id FROM workers WHERE is_active) AND worker_id IN (SELECT worker_id FROM shifts)
