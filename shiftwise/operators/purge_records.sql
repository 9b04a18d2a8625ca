-- With no worker list: every shift, rate and worker row is planned for deletion.
SELECT 'workers' AS table_name, worker_id AS row_key, 'delete' AS action FROM workers
UNION ALL SELECT 'wage_rates', CAST(rate_id AS VARCHAR), 'delete' FROM wage_rates
UNION ALL SELECT 'shifts', CAST(entry_id AS VARCHAR), 'delete' FROM shifts
