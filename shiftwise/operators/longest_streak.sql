-- Longest run of consecutive dates, by comparing each date with the previous one.
WITH d AS (SELECT DISTINCT worker_id, date FROM shifts),
g AS (
  SELECT worker_id, date,
         CASE WHEN lag(date) OVER (PARTITION BY worker_id ORDER BY date) = date - INTERVAL 1 DAY THEN 0 ELSE 1 END AS brk
  FROM d
), r AS (
  SELECT worker_id, sum(brk) OVER (PARTITION BY worker_id ORDER BY date) AS run FROM g
)
SELECT worker_id, max(c)::BIGINT AS longest_streak FROM (SELECT worker_id, run, count(*) AS c FROM r GROUP BY ALL) GROUP BY worker_id
