te_checks AS (
  SELECT f.file_name, f.snapshot_date, f.n_null = 0 AND f.n_req = 0 AND coalesce(r.n_rep, 0) = 0 AS accepted
  FROM (SELECT file_name, min(snapshot_date) AS snapshot_date,
               count(*) FILTER (WHERE terminal_id IS NULL) AS n_null,
               count(*) FILTER (WHERE false) AS n_req
        FROM terminal_snapshots GROUP BY file_name) f
  LEFT JOIN (SELECT file_name, count(*) AS n_rep FROM (
               SELECT file_name, terminal_id FROM terminal_snapshots WHERE terminal_id IS NOT NULL
               GROUP BY file_name, terminal_id HAVING count(*) > 1) t GROUP BY file_name) r
    ON f.file_name = r.file_name
),
te_acc AS (
  SELECT snapshot_date, terminal_id, terminal_type, terminal_city, terminal_address FROM terminal_snapshots
  WHERE snapshot_date NOT IN (SELECT snapshot_date FROM terminal_snapshots GROUP BY snapshot_date, terminal_id
                              HAVING terminal_id IS NULL OR count(*) > 1)
),
te_days AS (
  SELECT d, i, CAST(d + 1 AS TIMESTAMP) AS t
  FROM (SELECT d, row_number() OVER (ORDER BY d) AS i
        FROM (SELECT DISTINCT snapshot_date AS d FROM te_acc) x) y
),
te_keys AS (SELECT DISTINCT terminal_id AS k FROM te_acc),
te_grid AS (
  SELECT ks.k, dd.i, dd.d, dd.t, a.terminal_id IS NOT NULL AS present, a.terminal_type, a.terminal_city, a.terminal_address
  FROM te_keys ks CROSS JOIN te_days dd
  LEFT JOIN te_acc a ON a.terminal_id = ks.k AND a.snapshot_date = dd.d
),
te_walk0 AS (
  SELECT k, 0 AS i, CAST(NULL AS DATE) AS d, false AS live, CAST(NULL AS VARCHAR) AS l_terminal_type, CAST(NULL AS VARCHAR) AS l_terminal_city, CAST(NULL AS VARCHAR) AS l_terminal_address, CAST(NULL AS TIMESTAMP) AS l_start, false AS tomb, CAST(NULL AS VARCHAR) AS t_terminal_type, CAST(NULL AS VARCHAR) AS t_terminal_city, CAST(NULL AS VARCHAR) AS t_terminal_address, CAST(NULL AS TIMESTAMP) AS t_start, CAST(NULL AS VARCHAR) AS status, false AS c_live, CAST(NULL AS VARCHAR) AS cl_terminal_type, CAST(NULL AS VARCHAR) AS cl_terminal_city, CAST(NULL AS VARCHAR) AS cl_terminal_address, CAST(NULL AS TIMESTAMP) AS cl_start, false AS c_tomb, CAST(NULL AS VARCHAR) AS ct_terminal_type, CAST(NULL AS VARCHAR) AS ct_terminal_city, CAST(NULL AS VARCHAR) AS ct_terminal_address, CAST(NULL AS TIMESTAMP) AS ct_start, CAST(NULL AS TIMESTAMP) AS c_end FROM te_keys
  UNION ALL
  SELECT s.k, g.i, g.d,
      CASE WHEN x.status IN ('new', 'updated') THEN true WHEN x.status = 'deleted' THEN false ELSE s.live END,
      CASE WHEN x.status IN ('new', 'updated') THEN g.terminal_type WHEN x.status = 'deleted' THEN NULL ELSE s.l_terminal_type END, CASE WHEN x.status IN ('new', 'updated') THEN g.terminal_city WHEN x.status = 'deleted' THEN NULL ELSE s.l_terminal_city END, CASE WHEN x.status IN ('new', 'updated') THEN g.terminal_address WHEN x.status = 'deleted' THEN NULL ELSE s.l_terminal_address END,
      CASE WHEN x.status IN ('new', 'updated') THEN g.t WHEN x.status = 'deleted' THEN NULL ELSE s.l_start END,
      CASE WHEN x.status = 'deleted' THEN true WHEN x.status = 'updated' THEN false ELSE s.tomb END,
      CASE WHEN x.status = 'deleted' THEN s.l_terminal_type WHEN x.status = 'updated' THEN NULL ELSE s.t_terminal_type END, CASE WHEN x.status = 'deleted' THEN s.l_terminal_city WHEN x.status = 'updated' THEN NULL ELSE s.t_terminal_city END, CASE WHEN x.status = 'deleted' THEN s.l_terminal_address WHEN x.status = 'updated' THEN NULL ELSE s.t_terminal_address END,
      CASE WHEN x.status = 'deleted' THEN g.t WHEN x.status = 'updated' THEN NULL ELSE s.t_start END,
      x.status,
      x.status IN ('updated', 'deleted'),
      s.l_terminal_type, s.l_terminal_city, s.l_terminal_address, s.l_start,
      x.status IN ('updated', 'deleted') AND s.tomb,
      s.t_terminal_type, s.t_terminal_city, s.t_terminal_address, s.t_start,
      g.t - INTERVAL 1 SECOND
    FROM te_walk0 s JOIN te_grid g ON g.k = s.k AND g.i = s.i + 1
    CROSS JOIN LATERAL (SELECT CASE WHEN NOT s.live AND g.present THEN 'new' WHEN s.live AND NOT g.present THEN 'deleted' WHEN s.live AND g.present AND (coalesce(s.l_terminal_type <> g.terminal_type, false) OR coalesce(s.l_terminal_city <> g.terminal_city, false) OR coalesce(s.l_terminal_address <> g.terminal_address, false)) THEN 'updated' END AS status) x
),
te_last AS (SELECT w.* FROM te_walk0 w JOIN (SELECT k, max(i) AS i FROM te_walk0 GROUP BY k) m ON w.k = m.k AND w.i = m.i),
te_hist AS (
  SELECT k AS terminal_id, cl_terminal_type AS terminal_type, cl_terminal_city AS terminal_city, cl_terminal_address AS terminal_address, 0 AS deleted_flg, cl_start AS start_dttm, c_end AS end_dttm FROM te_walk0 WHERE c_live
  UNION ALL
  SELECT k, ct_terminal_type, ct_terminal_city, ct_terminal_address, 1, ct_start, c_end FROM te_walk0 WHERE c_tomb
  UNION ALL
  SELECT k, l_terminal_type, l_terminal_city, l_terminal_address, 0, l_start, TIMESTAMP '5999-12-31 23:59:59' FROM te_last WHERE live
  UNION ALL
  SELECT k, t_terminal_type, t_terminal_city, t_terminal_address, 1, t_start, TIMESTAMP '5999-12-31 23:59:59' FROM te_last WHERE tomb
),
te_changes AS (
  SELECT w.d AS snapshot_date, w.k AS terminal_id,
    CASE WHEN w.status = 'deleted' THEN w.cl_terminal_type ELSE g.terminal_type END AS terminal_type, CASE WHEN w.status = 'deleted' THEN w.cl_terminal_city ELSE g.terminal_city END AS terminal_city, CASE WHEN w.status = 'deleted' THEN w.cl_terminal_address ELSE g.terminal_address END AS terminal_address, w.status
  FROM te_walk0 w JOIN te_grid g ON g.k = w.k AND g.i = w.i WHERE w.status IS NOT NULL
)
