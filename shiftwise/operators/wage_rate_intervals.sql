-- Validity intervals of each worker's dated rates.
SELECT rate_id, worker_id, base_rate, effective_date AS valid_from,
       lead(effective_date) OVER (PARTITION BY worker_id ORDER BY effective_date, rate_id) AS valid_to
FROM wage_rates WHERE effective_date IS NOT NULL
