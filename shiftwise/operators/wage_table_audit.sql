-- One-row audit of the wage-rate table.
WITH per AS (
  SELECT worker_id, count(*) AS n,
         count(*) FILTER (WHERE role IS NOT NULL AND base_rate IS NOT NULL AND markup IS NOT NULL AND effective_date IS NOT NULL) AS c
  FROM wage_rates GROUP BY worker_id
)
SELECT sum(n)::BIGINT AS total_rows, count(*)::BIGINT AS workers, count(*) FILTER (WHERE n >= 2)::BIGINT AS workers_with_several,
       sum(c)::BIGINT AS complete_rows, (sum(n) - sum(c))::BIGINT AS incomplete_rows,
       list_sort(list(worker_id) FILTER (WHERE n >= 2)) AS several_workers
FROM per
