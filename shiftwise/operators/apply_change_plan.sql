-- The rate table after keeping the best-scored row per worker.
WITH s AS (
  SELECT *, 10 * ((role IS NOT NULL)::INT + (base_rate IS NOT NULL)::INT + (markup IS NOT NULL)::INT
               + (effective_date IS NOT NULL)::INT)
         + CASE WHEN effective_date IS NULL THEN 0 ELSE greatest(0, 365 - (DATE '2025-12-31' - effective_date)) / 365.0 * 5 END AS score
  FROM wage_rates
)
SELECT rate_id, worker_id, base_rate, role, agency, markup, effective_date FROM s
QUALIFY row_number() OVER (PARTITION BY worker_id ORDER BY score DESC, rate_id) = 1
