WITH RECURSIVE {terminal_history}
SELECT terminal_id, count(*) FILTER (WHERE deleted_flg = 0) AS versions,
       count(*) FILTER (WHERE deleted_flg = 1) AS tombstones,
       count(DISTINCT terminal_city) FILTER (WHERE deleted_flg = 0) AS cities,
       min(start_dttm) AS first_start
FROM te_hist GROUP BY terminal_id
