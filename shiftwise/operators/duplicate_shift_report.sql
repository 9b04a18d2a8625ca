-- Natural keys held by two or more stored shifts.
SELECT worker_id, date, in_minute, count(*)::BIGINT AS copies, list_sort(list(entry_id)) AS entry_ids,
       count(DISTINCT out_minute) > 1 AS differing_out
FROM shifts GROUP BY 1, 2, 3 HAVING count(*) >= 2
