{fraud_report},
numbered AS (
  SELECT *, lag(_seq) OVER (PARTITION BY file_name, card_num
    ORDER BY transaction_date, transaction_id, amount, oper_type, oper_result, terminal, _seq) AS prev_seq
  FROM with_city
),
kept_numbered AS (
  SELECT _seq, lag(_seq) OVER w AS seq_1, lag(_seq, 2) OVER w AS seq_2, lag(_seq, 3) OVER w AS seq_3 FROM kept
  WINDOW w AS (PARTITION BY file_name, card_num
    ORDER BY transaction_date, transaction_id, amount, oper_type, oper_result, terminal, _seq)
),
owner_hits AS (
  SELECT DISTINCT v._seq, o.passport_num AS passport, o.full_name AS fio, o.phone, v.report_dt, 'просроченный паспорт' AS event_type
  FROM valid v JOIN owners o ON v.card_num = o.card_num WHERE CAST(v.transaction_date AS DATE) > o.passport_valid_to
  UNION ALL
  SELECT DISTINCT v._seq, o.passport_num, o.full_name, o.phone, v.report_dt, 'не действующий договор'
  FROM valid v JOIN owners o ON v.card_num = o.card_num WHERE CAST(v.transaction_date AS DATE) > o.account_valid_to
  UNION ALL
  SELECT DISTINCT v._seq, o.passport_num, o.full_name, o.phone, v.report_dt, 'заблокированный паспорт'
  FROM valid v JOIN owners o ON v.card_num = o.card_num
  JOIN bl_hist b ON o.passport_num = b.passport AND b.deleted_flg = 0 AND b.start_dttm <= v.report_dt AND v.report_dt < b.end_dttm
  WHERE CAST(v.transaction_date AS DATE) <= b.date
),
sequence_hits AS (
  SELECT h.card_num, h.transaction_date AS event_dt, h.report_dt, 'в разных городах в течение одного часа' AS event_type,
         unnest([n._seq, n.prev_seq]) AS _seq
  FROM hop h JOIN numbered n ON h._seq = n._seq
  WHERE h.prev_date IS NOT NULL AND h.transaction_date - h.prev_date <= INTERVAL 3600 SECOND
    AND h.terminal_city IS NOT NULL AND h.prev_city IS NOT NULL AND h.terminal_city <> h.prev_city
  UNION ALL
  SELECT w.card_num, w.transaction_date, w.report_dt, '4 убывающие транзакции с одной успешной в течение 20 минут',
         unnest([k._seq, k.seq_1, k.seq_2, k.seq_3])
  FROM lw w JOIN kept_numbered k ON w._seq = k._seq
  WHERE rise_sum = 4 AND ok_sum = 1 AND ok = 1 AND third_prev_date IS NOT NULL
    AND w.transaction_date - third_prev_date <= INTERVAL 20 MINUTE
),
evidence AS (
  SELECT min(v.transaction_date) OVER (PARTITION BY o.event_type, o.report_dt, v.file_name, passport, fio, phone) AS event_dt,
         passport, fio, phone, event_type, o.report_dt, o._seq
  FROM owner_hits o JOIN valid v ON o._seq = v._seq
  UNION ALL
  SELECT h.event_dt, i.passport, i.fio, i.phone, h.event_type, h.report_dt, h._seq
  FROM sequence_hits h LEFT JOIN ident i ON h.card_num = i.card_num
)
SELECT e.event_dt, e.passport, e.fio, e.phone, e.event_type, e.report_dt,
       v.transaction_id, v.transaction_date, v.amount, v.card_num, v.oper_type, v.oper_result, v.terminal
FROM evidence e JOIN valid v ON e._seq = v._seq
