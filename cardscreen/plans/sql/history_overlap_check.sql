WITH RECURSIVE {terminal_history},
o AS (SELECT terminal_id, count(*) FILTER (WHERE end_dttm = TIMESTAMP '5999-12-31 23:59:59') AS open_rows
      FROM te_hist GROUP BY terminal_id),
p AS (SELECT a.terminal_id, count(*) AS overlaps FROM te_hist a JOIN te_hist b
        ON a.terminal_id = b.terminal_id AND a.deleted_flg = 0 AND b.deleted_flg = 0
       AND (a.start_dttm, a.end_dttm) < (b.start_dttm, b.end_dttm)
       AND a.start_dttm < b.end_dttm AND b.start_dttm < a.end_dttm
      GROUP BY a.terminal_id)
SELECT o.terminal_id, o.open_rows, coalesce(p.overlaps, 0) AS overlaps
FROM o LEFT JOIN p ON o.terminal_id = p.terminal_id
WHERE o.open_rows > 1 OR coalesce(p.overlaps, 0) > 0
