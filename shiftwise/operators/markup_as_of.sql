-- The markup in force per shift, by a correlated top-1 lookup.
SELECT s.entry_id,
       coalesce((SELECT am.markup FROM agency_markups am JOIN agencies a ON a.agency_id = am.agency_id
                 WHERE a.name = s.agency AND am.effective_date <= s.date
                 ORDER BY am.effective_date DESC, am.markup_id DESC LIMIT 1), 0)::DECIMAL(6,4) AS markup
FROM shifts s
