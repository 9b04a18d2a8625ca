-- Standard rate times one plus the markup in force for each position, agency and date.
WITH k AS (SELECT DISTINCT position, agency, date FROM shifts WHERE position IS NOT NULL AND agency IS NOT NULL),
p AS (
  SELECT k.*, CASE lower(trim(position)) WHEN 'general labor' THEN 16.00 WHEN 'forklift driver' THEN 18.00 END::DECIMAL(8,2) AS b,
         coalesce((SELECT am.markup FROM agency_markups am JOIN agencies a ON a.agency_id = am.agency_id
                   WHERE a.name = k.agency AND am.effective_date <= k.date
                   ORDER BY am.effective_date DESC, am.markup_id DESC LIMIT 1), 0)::DECIMAL(6,4) AS mk
  FROM k
)
SELECT position, agency, date, b AS base_rate, CASE WHEN b IS NOT NULL THEN mk END AS markup,
       (b * (1 + mk))::DECIMAL(16,6) AS total_rate, CASE WHEN b IS NULL THEN 'unknown position' END AS error
FROM p
