WITH snaps AS (
  SELECT file_name, snapshot_date, passport AS k, (date IS NULL) AS req_null, 'passport_blacklist' AS kind
  FROM blacklist_snapshots
  UNION ALL
  SELECT file_name, snapshot_date, terminal_id, false, 'terminals' FROM terminal_snapshots
),
rep AS (SELECT file_name, count(*) AS repeated_keys FROM (
          SELECT file_name, k FROM snaps WHERE k IS NOT NULL GROUP BY file_name, k HAVING count(*) > 1) t
        GROUP BY file_name),
per AS (SELECT file_name, any_value(kind) AS kind, min(snapshot_date) AS snapshot_date, count(*) AS rows,
               count(*) FILTER (WHERE k IS NULL) AS null_keys,
               count(*) FILTER (WHERE req_null) AS null_required
        FROM snaps GROUP BY file_name)
SELECT p.file_name, p.kind, p.snapshot_date, p.rows, p.null_keys, coalesce(r.repeated_keys, 0) AS repeated_keys,
       p.null_required,
       p.null_keys = 0 AND coalesce(r.repeated_keys, 0) = 0 AND p.null_required = 0 AS accepted
FROM per p LEFT JOIN rep r ON p.file_name = r.file_name
