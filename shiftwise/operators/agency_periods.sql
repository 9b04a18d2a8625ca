-- Agency periods with a plain ordered window over each worker's shifts.
WITH o AS (
  SELECT worker_id, date, entry_id, agency,
         lag(agency) OVER (PARTITION BY worker_id ORDER BY date, entry_id) AS prev,
         row_number() OVER (PARTITION BY worker_id ORDER BY date, entry_id) AS rn
  FROM shifts
), s AS (
  SELECT *, sum(CASE WHEN rn = 1 OR prev IS DISTINCT FROM agency THEN 1 ELSE 0 END)
              OVER (PARTITION BY worker_id ORDER BY date, entry_id) AS run
  FROM o
), runs AS (
  SELECT worker_id, run, any_value(agency) AS agency, min(date) AS start_date, max(date) AS end_date
  FROM s GROUP BY worker_id, run
)
SELECT worker_id, CAST(row_number() OVER (PARTITION BY worker_id ORDER BY run) AS INTEGER) AS period_no,
       agency, start_date, end_date
FROM runs WHERE agency IS NOT NULL AND trim(agency, ' ' || chr(9) || chr(10) || chr(13)) <> ''
