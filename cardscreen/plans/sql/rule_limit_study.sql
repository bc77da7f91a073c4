{fraud_report},
hits AS (
  SELECT 'в разных городах в течение одного часа' AS event_type, card_num, amount, transaction_date - prev_date AS span
  FROM hop WHERE prev_date IS NOT NULL AND terminal_city <> prev_city
  UNION ALL
  SELECT '4 убывающие транзакции с одной успешной в течение 20 минут', card_num, amount, transaction_date - third_prev_date
  FROM lw WHERE rise_sum = 4 AND ok_sum = 1 AND ok = 1 AND third_prev_date IS NOT NULL
),
limits AS (
  SELECT 'в разных городах в течение одного часа' AS event_type, unnest([900, 1800, 3600, 7200]) AS limit_seconds
  UNION ALL
  SELECT '4 убывающие транзакции с одной успешной в течение 20 минут', unnest([600, 1200, 2400])
)
SELECT l.event_type, l.limit_seconds, count(h.event_type) AS hits, count(DISTINCT h.card_num) AS cards,
       coalesce(sum(h.amount), 0) AS hit_amount
FROM limits l LEFT JOIN hits h ON h.event_type = l.event_type AND h.span <= to_seconds(l.limit_seconds)
GROUP BY l.event_type, l.limit_seconds
