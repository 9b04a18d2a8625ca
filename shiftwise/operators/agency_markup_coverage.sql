WITH firsts AS (
    SELECT a.name, min(m.effective_date) AS first_markup_date
    FROM agencies a LEFT JOIN agency_markups m USING (agency_id) GROUP BY a.name
)
SELECT agency, strftime(date, '%Y-%m') AS month,
       CASE WHEN any_value(f.name) IS NULL THEN 'unknown_agency'
            WHEN any_value(first_markup_date) IS NULL THEN 'no_markup' ELSE 'starts_later' END AS reason,
       count(*) AS shifts, list_sort(list(DISTINCT date)) AS dates,
       sum(greatest(0, (out_minute - in_minute + 1440) % 1440 - coalesce(lunch_minutes, 30))) / 60 AS hours,
       any_value(first_markup_date) AS first_markup_date
FROM shifts s LEFT JOIN firsts f ON f.name = s.agency
WHERE agency IS NOT NULL AND (first_markup_date IS NULL OR date < first_markup_date)
GROUP BY 1, 2
