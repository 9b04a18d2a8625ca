-- Filter value lists: agencies, weeks, and agencies of workers' first shifts.
SELECT 'agency' AS domain, agency AS value, row_number() OVER (ORDER BY agency)::BIGINT AS rank
FROM (SELECT DISTINCT agency FROM shifts WHERE agency IS NOT NULL)
UNION ALL
SELECT 'week', strftime(ws, '%Y-%m-%d'), row_number() OVER (ORDER BY ws DESC)::BIGINT
FROM (SELECT DISTINCT date_trunc('week', date)::DATE AS ws FROM shifts)
UNION ALL
SELECT 'first_shift_agency', a, row_number() OVER (ORDER BY a)::BIGINT
FROM (SELECT DISTINCT arg_min(agency, entry_id) AS a FROM shifts GROUP BY worker_id HAVING a IS NOT NULL)
