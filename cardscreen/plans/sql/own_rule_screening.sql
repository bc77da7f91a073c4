{fraud_report}
SELECT v.transaction_date AS event_dt, i.passport, i.fio, i.phone,
       'неизвестный терминал' AS event_type, v.report_dt
FROM valid v LEFT JOIN ident i ON v.card_num = i.card_num
WHERE NOT EXISTS (
  SELECT 1 FROM te_hist h WHERE h.terminal_id = v.terminal AND h.deleted_flg = 0
    AND h.start_dttm <= v.report_dt AND v.report_dt < h.end_dttm)
