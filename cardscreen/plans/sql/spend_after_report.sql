{fraud_report},
named AS (
  SELECT event_type, passport, fio, phone, min(report_dt) AS reported_at FROM report
  WHERE passport IS NOT NULL GROUP BY event_type, passport, fio, phone
),
held AS (
  SELECT DISTINCT n.*, i.card_num FROM named n LEFT JOIN ident i
    ON i.passport = n.passport AND i.fio = n.fio AND i.phone IS NOT DISTINCT FROM n.phone
),
spending AS (
  SELECT * FROM valid v
  WHERE oper_result = 'SUCCESS' AND oper_type <> 'DEPOSIT' AND NOT EXISTS (
    SELECT 1 FROM valid n WHERE n.transaction_id = v.transaction_id AND n.batch_date > v.batch_date)
)
SELECT h.event_type, h.passport, h.fio, h.phone, h.reported_at, count(DISTINCT h.card_num) AS cards,
       count(DISTINCT p.card_num) AS cards_used, count(p.card_num) AS txn_count,
       coalesce(sum(p.amount), 0) AS amount, max(p.transaction_date) AS last_dt
FROM held h LEFT JOIN spending p ON p.card_num = h.card_num AND p.transaction_date >= h.reported_at
GROUP BY h.event_type, h.passport, h.fio, h.phone, h.reported_at
