-- Each agency's markups, newest first.
SELECT m.agency_id, a.name, m.markup_id, m.markup, m.effective_date,
       CAST(row_number() OVER (PARTITION BY m.agency_id ORDER BY m.effective_date DESC, m.markup_id DESC) AS INTEGER) AS rank
FROM agency_markups m JOIN agencies a ON a.agency_id = m.agency_id
