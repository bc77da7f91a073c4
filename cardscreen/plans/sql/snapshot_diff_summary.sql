WITH RECURSIVE {terminal_history},
{blacklist_history},
files AS (
  SELECT c.file_name, 'passport_blacklist' AS kind, c.snapshot_date, c.accepted,
         count(x.status) FILTER (WHERE x.status = 'new') AS new_keys,
         count(x.status) FILTER (WHERE x.status = 'updated') AS updated_keys,
         count(x.status) FILTER (WHERE x.status = 'deleted') AS deleted_keys
  FROM bl_checks c LEFT JOIN bl_changes x ON x.snapshot_date = c.snapshot_date
  GROUP BY ALL
  UNION ALL
  SELECT c.file_name, 'terminals', c.snapshot_date, c.accepted,
         count(x.status) FILTER (WHERE x.status = 'new'),
         count(x.status) FILTER (WHERE x.status = 'updated'),
         count(x.status) FILTER (WHERE x.status = 'deleted')
  FROM te_checks c LEFT JOIN te_changes x ON x.snapshot_date = c.snapshot_date
  GROUP BY ALL
)
SELECT * FROM files
