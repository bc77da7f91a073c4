WITH RECURSIVE {terminal_history}
SELECT terminal_id, terminal_type, terminal_city, terminal_address, start_dttm FROM te_hist
WHERE deleted_flg = 0 AND start_dttm <= TIMESTAMP '2024-05-13 00:00:00' AND TIMESTAMP '2024-05-13 00:00:00' < end_dttm
