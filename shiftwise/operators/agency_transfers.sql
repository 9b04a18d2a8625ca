-- Workers with two or more distinct non-blank agencies.
SELECT worker_id, list_sort(list(DISTINCT agency)) AS agencies, count(DISTINCT agency)::INTEGER AS n_agencies
FROM shifts WHERE agency IS NOT NULL AND trim(agency, ' ' || chr(9) || chr(10) || chr(13)) <> ''
GROUP BY worker_id HAVING count(DISTINCT agency) >= 2
