-- The fixed alias markup of each rate row's agency.
SELECT rate_id, agency,
       CASE WHEN agency IN ('JJ', 'JJ Staffing') THEN 0.25 WHEN agency IN ('Stride', 'Stride Staffing') THEN 0.30 ELSE 0 END::DECIMAL(6,4) AS static_markup
FROM wage_rates
