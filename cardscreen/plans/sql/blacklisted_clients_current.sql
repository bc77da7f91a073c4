WITH RECURSIVE {blacklist_history}
SELECT DISTINCT c.client_id,
       coalesce(c.last_name, '') || ' ' || coalesce(c.first_name, '') || ' ' || coalesce(c.patronymic, '') AS full_name,
       c.passport_num, b.date
FROM bank_clients c JOIN bl_hist b ON c.passport_num = b.passport
WHERE b.deleted_flg = 0 AND b.start_dttm <= TIMESTAMP '2024-05-13 00:00:00' AND TIMESTAMP '2024-05-13 00:00:00' < b.end_dttm
