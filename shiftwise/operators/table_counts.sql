-- Row counts of the three main tables and their total.
SELECT 'shifts' AS table_name, (SELECT count(*) FROM shifts)::BIGINT AS row_count
UNION ALL SELECT 'wage_rates', (SELECT count(*) FROM wage_rates)
UNION ALL SELECT 'workers', (SELECT count(*) FROM workers)
UNION ALL SELECT 'total', (SELECT count(*) FROM shifts) + (SELECT count(*) FROM wage_rates) + (SELECT count(*) FROM workers)
