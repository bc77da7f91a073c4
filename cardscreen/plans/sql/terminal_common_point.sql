{fraud_report},
first_hits AS (
  SELECT card_num, min(transaction_date) AS first_hit FROM (
    SELECT card_num, transaction_date FROM hop
    WHERE transaction_date - prev_date <= INTERVAL 3600 SECOND AND terminal_city <> prev_city
    UNION ALL
    SELECT card_num, transaction_date FROM lw
    WHERE rise_sum = 4 AND ok_sum = 1 AND ok = 1 AND transaction_date - third_prev_date <= INTERVAL 20 MINUTE) t
  GROUP BY card_num
),
usage AS (
  SELECT * FROM valid v
  WHERE card_num IS NOT NULL AND terminal IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM valid n WHERE n.transaction_id = v.transaction_id AND n.batch_date > v.batch_date)
)
SELECT u.terminal, count(DISTINCT u.card_num) AS cards,
       count(DISTINCT u.card_num) FILTER (WHERE u.transaction_date < f.first_hit) AS hit_later,
       count(DISTINCT u.card_num) FILTER (WHERE u.transaction_date < f.first_hit) / count(DISTINCT u.card_num) AS hit_share
FROM usage u LEFT JOIN first_hits f ON u.card_num = f.card_num
GROUP BY u.terminal
