-- Standard rate of each rate row's role and whether the amount departs from it.
WITH s AS (
  SELECT rate_id, base_rate,
         CASE lower(trim(role)) WHEN 'general labor' THEN 16.00 WHEN 'forklift driver' THEN 18.00 END::DECIMAL(8,2) AS std
  FROM wage_rates
)
SELECT rate_id, std AS standard_rate, coalesce(base_rate IS NOT NULL AND std IS NOT NULL AND abs(base_rate - std) > 0.01, false) AS is_override
FROM s
