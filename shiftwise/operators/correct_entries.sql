-- Final values of shifts with an accepted correction (the latest wins).
WITH c AS (
  SELECT c.*, trim(c.worker_id) AS wid, trim(c.date) AS ds, trim(c.time_in) AS ti, trim(c.time_out) AS tt,
         trim(c.lunch_minutes) AS ls
  FROM entry_corrections c WHERE c.entry_id IN (SELECT entry_id FROM shifts)
), p AS (
  SELECT *,
    CASE WHEN regexp_matches(ds, '^\d{4}-\d{1,2}-\d{1,2}$') THEN string_split(ds, '-')
         WHEN regexp_matches(ds, '^\d{1,2}/\d{1,2}/\d{2}$') THEN string_split(ds, '/') END AS dp,
    regexp_matches(ds, '^\d{4}-\d{1,2}-\d{1,2}$') AS ymd,
    CASE WHEN regexp_matches(ti, '^([01]?[0-9]|2[0-3]):[0-5][0-9]$') THEN CAST(split_part(ti, ':', 1) AS INT) * 60 + CAST(split_part(ti, ':', 2) AS INT) END AS tin,
    CASE WHEN regexp_matches(tt, '^([01]?[0-9]|2[0-3]):[0-5][0-9]$') THEN CAST(split_part(tt, ':', 1) AS INT) * 60 + CAST(split_part(tt, ':', 2) AS INT) END AS tout,
    CASE WHEN ls IS NULL OR ls = '' THEN 30
         WHEN regexp_matches(ls, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN CAST(trunc(CAST(ls AS DOUBLE)) AS INT) END AS lunch
  FROM c
), v AS (
  SELECT *,
    CASE WHEN ymd THEN CAST(dp[1] AS INT) WHEN dp IS NOT NULL THEN CAST(dp[3] AS INT) + CASE WHEN CAST(dp[3] AS INT) < 69 THEN 2000 ELSE 1900 END END AS y,
    CASE WHEN ymd THEN CAST(dp[2] AS INT) WHEN dp IS NOT NULL THEN CAST(dp[1] AS INT) END AS mo,
    CASE WHEN ymd THEN CAST(dp[3] AS INT) WHEN dp IS NOT NULL THEN CAST(dp[2] AS INT) END AS dy
  FROM p
), ok AS (
  SELECT *, CASE WHEN y >= 1 AND mo BETWEEN 1 AND 12 AND dy >= 1 THEN CASE WHEN dy <= day(last_day(make_date(y, mo, 1))) THEN make_date(y, mo, dy) END END AS d
  FROM v
), acc AS (
  SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY submitted_at DESC, correction_id DESC) AS n FROM ok
  WHERE wid IS NOT NULL AND wid <> '' AND d IS NOT NULL AND tin IS NOT NULL AND tout IS NOT NULL
    AND lunch BETWEEN 0 AND 120
    AND (CASE WHEN ((tout - tin) % 1440 + 1440) % 1440 = 0 THEN 1440 ELSE ((tout - tin) % 1440 + 1440) % 1440 END) >= 30
)
SELECT a.entry_id, a.wid AS worker_id, a.d AS date, a.tin AS in_minute, a.tout AS out_minute, a.lunch AS lunch_minutes,
       s.agency, s.position
FROM acc a JOIN shifts s ON s.entry_id = a.entry_id WHERE a.n = 1
