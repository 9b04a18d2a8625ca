-- Keep the best-scored rate per worker (lowest id on a tie), delete the rest.
WITH s AS (
  SELECT rate_id, worker_id,
         10 * ((role IS NOT NULL)::INT + (base_rate IS NOT NULL)::INT + (markup IS NOT NULL)::INT
               + (effective_date IS NOT NULL)::INT)
         + CASE WHEN effective_date IS NULL THEN 0
                ELSE greatest(0, 365 - (DATE '2025-12-31' - effective_date)) / 365.0 * 5 END AS score
  FROM wage_rates
)
SELECT rate_id, worker_id,
       CASE WHEN row_number() OVER (PARTITION BY worker_id ORDER BY score DESC, rate_id) = 1 THEN 'keep' ELSE 'delete' END AS action,
       score
FROM s
