{fraud_report}
SELECT passport, fio, phone,
  count(*) FILTER (WHERE event_type = 'просроченный паспорт') AS expired_passport,
  count(*) FILTER (WHERE event_type = 'заблокированный паспорт') AS blacklisted,
  count(*) FILTER (WHERE event_type = 'не действующий договор') AS expired_account,
  count(*) FILTER (WHERE event_type = 'в разных городах в течение одного часа') AS city_hop,
  count(*) FILTER (WHERE event_type = '4 убывающие транзакции с одной успешной в течение 20 минут') AS amount_ladder,
  count(*) AS total, min(event_dt) AS first_event
FROM report GROUP BY passport, fio, phone
