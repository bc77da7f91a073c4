WITH RECURSIVE {terminal_history}
SELECT g.d AS snapshot_date, g.k AS terminal_id,
       CASE coalesce(w.status, 'same') WHEN 'deleted' THEN 'removed' WHEN 'updated' THEN 'changed' ELSE coalesce(w.status, 'same') END AS action,
       CASE WHEN w.status IN ('new', 'updated') THEN g.terminal_type ELSE p.l_terminal_type END AS terminal_type,
       CASE WHEN w.status IN ('new', 'updated') THEN g.terminal_city ELSE p.l_terminal_city END AS terminal_city,
       CASE WHEN w.status IN ('new', 'updated') THEN g.terminal_address ELSE p.l_terminal_address END AS terminal_address,
       w.status IS NULL AND ((g.terminal_type IS NULL) <> (p.l_terminal_type IS NULL)
         OR (g.terminal_city IS NULL) <> (p.l_terminal_city IS NULL)
         OR (g.terminal_address IS NULL) <> (p.l_terminal_address IS NULL)) AS null_ignored
FROM te_grid g JOIN te_walk0 w ON w.k = g.k AND w.i = g.i JOIN te_walk0 p ON p.k = g.k AND p.i = g.i - 1
WHERE g.present OR p.live
