-- Shift agency names matching no registered agency, with a close match.
SELECT s.agency, count(*)::BIGINT AS shifts, sum(greatest(0, ((out_minute - in_minute) % 1440 + 1440) % 1440 - coalesce(lunch_minutes, 30))) / 60.0 AS hours,
       (SELECT min(a.name) FROM agencies a
        WHERE lower(regexp_replace(a.name, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(s.agency, '^\s+|\s+$', '', 'g'))) AS close_match
FROM shifts s WHERE s.agency IS NOT NULL AND s.agency NOT IN (SELECT name FROM agencies) GROUP BY s.agency
