bl_checks AS (
  SELECT f.file_name, f.snapshot_date, f.n_null = 0 AND f.n_req = 0 AND coalesce(r.n_rep, 0) = 0 AS accepted
  FROM (SELECT file_name, min(snapshot_date) AS snapshot_date,
               count(*) FILTER (WHERE passport IS NULL) AS n_null,
               count(*) FILTER (WHERE date IS NULL) AS n_req
        FROM blacklist_snapshots GROUP BY file_name) f
  LEFT JOIN (SELECT file_name, count(*) AS n_rep FROM (
               SELECT file_name, passport FROM blacklist_snapshots WHERE passport IS NOT NULL
               GROUP BY file_name, passport HAVING count(*) > 1) t GROUP BY file_name) r
    ON f.file_name = r.file_name
),
bl_acc AS (
  SELECT snapshot_date, passport, max(date) AS date FROM blacklist_snapshots
  WHERE snapshot_date NOT IN (SELECT snapshot_date FROM blacklist_snapshots WHERE passport IS NULL OR date IS NULL)
  GROUP BY snapshot_date, passport
),
bl_days AS (
  SELECT d, i, CAST(d + 1 AS TIMESTAMP) AS t
  FROM (SELECT d, row_number() OVER (ORDER BY d) AS i
        FROM (SELECT DISTINCT snapshot_date AS d FROM bl_acc) x) y
),
bl_keys AS (SELECT DISTINCT passport AS k FROM bl_acc),
bl_grid AS (
  SELECT ks.k, dd.i, dd.d, dd.t, a.passport IS NOT NULL AS present, a.date
  FROM bl_keys ks CROSS JOIN bl_days dd
  LEFT JOIN bl_acc a ON a.passport = ks.k AND a.snapshot_date = dd.d
),
bl_walk0 AS (
  SELECT k, 0 AS i, CAST(NULL AS DATE) AS d, false AS live, CAST(NULL AS DATE) AS l_date, CAST(NULL AS TIMESTAMP) AS l_start, false AS tomb, CAST(NULL AS DATE) AS t_date, CAST(NULL AS TIMESTAMP) AS t_start, CAST(NULL AS VARCHAR) AS status, false AS c_live, CAST(NULL AS DATE) AS cl_date, CAST(NULL AS TIMESTAMP) AS cl_start, false AS c_tomb, CAST(NULL AS DATE) AS ct_date, CAST(NULL AS TIMESTAMP) AS ct_start, CAST(NULL AS TIMESTAMP) AS c_end FROM bl_keys
  UNION ALL
  SELECT s.k, g.i, g.d,
      CASE WHEN x.status IN ('new', 'updated') THEN true WHEN x.status = 'deleted' THEN false ELSE s.live END,
      CASE WHEN x.status IN ('new', 'updated') THEN g.date WHEN x.status = 'deleted' THEN NULL ELSE s.l_date END,
      CASE WHEN x.status IN ('new', 'updated') THEN g.t WHEN x.status = 'deleted' THEN NULL ELSE s.l_start END,
      CASE WHEN x.status = 'deleted' THEN true WHEN x.status = 'updated' THEN false ELSE s.tomb END,
      CASE WHEN x.status = 'deleted' THEN s.l_date WHEN x.status = 'updated' THEN NULL ELSE s.t_date END,
      CASE WHEN x.status = 'deleted' THEN g.t WHEN x.status = 'updated' THEN NULL ELSE s.t_start END,
      x.status,
      x.status IN ('updated', 'deleted'),
      s.l_date, s.l_start,
      x.status IN ('updated', 'deleted') AND s.tomb,
      s.t_date, s.t_start,
      g.t - INTERVAL 1 SECOND
    FROM bl_walk0 s JOIN bl_grid g ON g.k = s.k AND g.i = s.i + 1
    CROSS JOIN LATERAL (SELECT CASE WHEN NOT s.live AND g.present THEN 'new' WHEN s.live AND NOT g.present THEN 'deleted' WHEN s.live AND g.present AND (coalesce(s.l_date <> g.date, false)) THEN 'updated' END AS status) x
),
bl_last AS (SELECT w.* FROM bl_walk0 w JOIN (SELECT k, max(i) AS i FROM bl_walk0 GROUP BY k) m ON w.k = m.k AND w.i = m.i),
bl_hist AS (
  SELECT k AS passport, cl_date AS date, 0 AS deleted_flg, cl_start AS start_dttm, c_end AS end_dttm FROM bl_walk0 WHERE c_live
  UNION ALL
  SELECT k, ct_date, 1, ct_start, c_end FROM bl_walk0 WHERE c_tomb
  UNION ALL
  SELECT k, l_date, 0, l_start, TIMESTAMP '5999-12-31 23:59:59' FROM bl_last WHERE live
  UNION ALL
  SELECT k, t_date, 1, t_start, TIMESTAMP '5999-12-31 23:59:59' FROM bl_last WHERE tomb
),
bl_changes AS (
  SELECT w.d AS snapshot_date, w.k AS passport,
    CASE WHEN w.status = 'deleted' THEN w.cl_date ELSE g.date END AS date, w.status
  FROM bl_walk0 w JOIN bl_grid g ON g.k = w.k AND g.i = w.i WHERE w.status IS NOT NULL
)
