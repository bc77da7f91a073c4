WITH RECURSIVE {blacklist_history}
SELECT date, passport, start_dttm FROM bl_hist
WHERE deleted_flg = 0 AND start_dttm <= TIMESTAMP '2024-05-13 00:00:00' AND TIMESTAMP '2024-05-13 00:00:00' < end_dttm
