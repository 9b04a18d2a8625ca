-- The line of every shift, empty cells as null.
SELECT worker_id, strftime(date, '%Y-%m-%d') AS date,
       lpad(CAST(in_minute // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(in_minute % 60 AS VARCHAR), 2, '0') AS time_in,
       lpad(CAST(out_minute // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(out_minute % 60 AS VARCHAR), 2, '0') AS time_out,
       CAST(lunch_minutes AS VARCHAR) AS lunch_minutes, nullif(agency, '') AS agency
FROM shifts
