-- Row counts of the five stored tables.
SELECT 'shifts' AS table_name, count(*)::BIGINT AS row_count FROM shifts
UNION ALL SELECT 'workers', count(*) FROM workers
UNION ALL SELECT 'wage_rates', count(*) FROM wage_rates
UNION ALL SELECT 'agencies', count(*) FROM agencies
UNION ALL SELECT 'agency_markups', count(*) FROM agency_markups
