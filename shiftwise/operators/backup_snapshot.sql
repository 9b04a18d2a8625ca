-- Manifest of a snapshot: the row count of each non-empty table and the stamp.
SELECT * FROM (
  SELECT 'shifts' AS table_name, (SELECT count(*) FROM shifts)::BIGINT AS row_count, '20251231_000000' AS stamp
  UNION ALL SELECT 'workers', (SELECT count(*) FROM workers), '20251231_000000'
  UNION ALL SELECT 'wage_rates', (SELECT count(*) FROM wage_rates), '20251231_000000'
) WHERE row_count > 0
