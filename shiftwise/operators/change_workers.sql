-- Registered workers after their toggles and latest rename.
SELECT w.worker_id,
       coalesce((SELECT struct_pack(n := trim(c.name)) FROM worker_changes c WHERE c.worker_id = w.worker_id AND c.action = 'rename'
                 ORDER BY c.submitted_at DESC, c.change_id DESC LIMIT 1).n, w.name) AS name,
       CASE WHEN (SELECT count(*) FROM worker_changes c WHERE c.worker_id = w.worker_id AND c.action = 'toggle') % 2 = 1
            THEN NOT w.is_active ELSE w.is_active END AS is_active
FROM workers w WHERE EXISTS (SELECT 1 FROM worker_changes c WHERE c.worker_id = w.worker_id)
