-- Outcome of each markup change replayed in submission order.
WITH c AS (
  SELECT c.*, trim(c.effective_date) AS ds, trim(c.markup) AS ms,
         coalesce((SELECT count(*) FROM markup_changes e WHERE e.markup_id = c.markup_id AND e.action = 'delete'
                   AND (e.submitted_at, e.change_id) < (c.submitted_at, c.change_id)), 0) AS earlier_deletes,
         (SELECT agency_id FROM agency_markups m WHERE m.markup_id = c.markup_id) AS stored_agency,
         c.markup_id IN (SELECT markup_id FROM agency_markups) AS stored,
         c.agency_id IN (SELECT agency_id FROM agencies) AS known_agency
  FROM markup_changes c
), p AS (
  SELECT *,
    CASE WHEN regexp_matches(ds, '^\d{4}-\d{1,2}-\d{1,2}$') THEN string_split(ds, '-')
         WHEN regexp_matches(ds, '^\d{1,2}/\d{1,2}/\d{2}$') THEN string_split(ds, '/') END AS dp,
    regexp_matches(ds, '^\d{4}-\d{1,2}-\d{1,2}$') AS ymd,
    CASE WHEN regexp_matches(ms, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(ms AS DECIMAL(6,4)) END AS mk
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
  SELECT *, CASE WHEN action = 'add' AND coalesce(known_agency, false) AND mk IS NOT NULL AND dt IS NOT NULL THEN 'insert'
                 WHEN action = 'edit' AND exists_now AND mk IS NOT NULL AND dt IS NOT NULL THEN 'update'
                 WHEN action = 'delete' AND exists_now THEN 'delete' ELSE 'error' END AS outcome
  FROM d
)
SELECT change_id, outcome, CASE WHEN action <> 'add' THEN markup_id END AS markup_id,
       CASE WHEN outcome = 'insert' THEN agency_id WHEN outcome = 'update' THEN stored_agency END AS agency_id,
       CASE WHEN outcome IN ('insert', 'update') THEN mk END AS markup,
       CASE WHEN outcome IN ('insert', 'update') THEN dt END AS effective_date
FROM o
