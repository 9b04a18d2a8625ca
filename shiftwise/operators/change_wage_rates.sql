-- Outcome of each wage-rate change replayed in submission order.
WITH c AS (
  SELECT c.*, trim(c.effective_date) AS ds, trim(c.base_rate) AS bs,
         NULLIF(trim(c.role), '') AS role_v, NULLIF(trim(c.agency), '') AS agency_v,
         coalesce((SELECT count(*) FROM rate_changes e WHERE e.rate_id = c.rate_id AND e.action = 'delete'
                   AND (e.submitted_at, e.change_id) < (c.submitted_at, c.change_id)), 0) AS earlier_deletes,
         c.rate_id IN (SELECT rate_id FROM wage_rates) AS stored
  FROM rate_changes c
), p AS (
  SELECT *,
    CASE WHEN regexp_matches(ds, '^\d{4}-\d{1,2}-\d{1,2}$') THEN string_split(ds, '-')
         WHEN regexp_matches(ds, '^\d{1,2}/\d{1,2}/\d{2}$') THEN string_split(ds, '/') END AS dp,
    regexp_matches(ds, '^\d{4}-\d{1,2}-\d{1,2}$') AS ymd,
    CASE WHEN regexp_matches(bs, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(bs AS DECIMAL(8,2)) END AS rate
  FROM c
), v AS (
  SELECT *,
    CASE WHEN ymd THEN CAST(dp[1] AS INT) WHEN dp IS NOT NULL THEN CAST(dp[3] AS INT) + CASE WHEN CAST(dp[3] AS INT) < 69 THEN 2000 ELSE 1900 END END AS y,
    CASE WHEN ymd THEN CAST(dp[2] AS INT) WHEN dp IS NOT NULL THEN CAST(dp[1] AS INT) END AS mo,
    CASE WHEN ymd THEN CAST(dp[3] AS INT) WHEN dp IS NOT NULL THEN CAST(dp[2] AS INT) END AS dy
  FROM p
), d AS (
  SELECT *, CASE WHEN y >= 1 AND mo BETWEEN 1 AND 12 AND dy >= 1 THEN CASE WHEN dy <= day(last_day(make_date(y, mo, 1))) THEN make_date(y, mo, dy) END END AS dt,
         coalesce(stored, false) AND earlier_deletes = 0 AS exists_now
  FROM v
), o AS (
  SELECT *, CASE WHEN action = 'add' AND dt IS NOT NULL AND rate IS NOT NULL THEN 'insert'
                 WHEN action = 'edit' AND exists_now AND dt IS NOT NULL AND rate IS NOT NULL THEN 'update'
                 WHEN action = 'delete' AND exists_now THEN 'delete' ELSE 'error' END AS outcome
  FROM d
)
SELECT change_id, outcome, CASE WHEN action <> 'add' THEN rate_id END AS rate_id,
       CASE WHEN outcome IN ('insert', 'update') THEN trim(worker_id) END AS worker_id,
       CASE WHEN outcome IN ('insert', 'update') THEN rate END AS base_rate,
       CASE WHEN outcome IN ('insert', 'update') THEN role_v END AS role,
       CASE WHEN outcome IN ('insert', 'update') THEN agency_v END AS agency,
       CASE WHEN outcome IN ('insert', 'update') THEN
         CASE WHEN agency_v IN ('JJ', 'JJ Staffing') THEN 0.25 WHEN agency_v IN ('Stride', 'Stride Staffing') THEN 0.30 ELSE 0 END END::DECIMAL(6,4) AS markup,
       CASE WHEN outcome IN ('insert', 'update') THEN dt END AS effective_date
FROM o
