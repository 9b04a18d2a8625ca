-- Validity intervals of each agency's markups.
SELECT markup_id, agency_id, markup, effective_date AS valid_from,
       lead(effective_date) OVER (PARTITION BY agency_id ORDER BY effective_date, markup_id) AS valid_to
FROM agency_markups
