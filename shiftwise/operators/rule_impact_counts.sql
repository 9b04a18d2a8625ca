WITH tenure AS (
    SELECT r.rate_id, r.effective_date, r.agency,
           coalesce((SELECT min(date) FROM shifts s WHERE s.worker_id = r.worker_id), DATE '2025-12-31') AS hired,
           coalesce((SELECT agency FROM shifts s WHERE s.worker_id = r.worker_id AND agency IS NOT NULL
                     ORDER BY date DESC, entry_id DESC LIMIT 1),
                    (SELECT agency FROM wage_rates o WHERE o.worker_id = r.worker_id AND agency IS NOT NULL
                     ORDER BY rate_id LIMIT 1)) AS current_agency
    FROM wage_rates r
), needs AS (
    SELECT effective_date IS DISTINCT FROM hired AS new_date,
           current_agency IS NOT NULL AND agency IS DISTINCT FROM current_agency AS new_agency
    FROM tenure
)
SELECT count(*) AS wage_rates, count(*) FILTER (new_date OR new_agency) AS to_change,
       count(*) FILTER (new_date) AS date_changes, count(*) FILTER (new_agency) AS agency_changes,
       count(*) FILTER (new_date AND new_agency) AS both_changes
FROM needs
