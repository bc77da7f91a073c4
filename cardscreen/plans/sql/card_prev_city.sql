WITH RECURSIVE lines AS MATERIALIZED (
  SELECT *, row_number() OVER () AS _seq,
    CAST(strptime(regexp_extract(file_name, '(\d{8})', 1), '%d%m%Y') AS DATE) AS batch_date,
    CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN CAST(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS ts,
    TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) AS amt
  FROM txn_files
),
valid AS (
  SELECT transaction_id, ts AS transaction_date, amt AS amount, card_num, oper_type, oper_result,
         terminal, file_name, batch_date, _seq, CAST(batch_date + 1 AS TIMESTAMP) AS report_dt
  FROM lines WHERE ts IS NOT NULL AND amt IS NOT NULL
),
{terminal_history},
with_city AS (
  SELECT v.*, h.terminal_type, h.terminal_city, h.terminal_address FROM valid v
  LEFT JOIN te_hist h ON v.terminal = h.terminal_id AND h.deleted_flg = 0
    AND h.start_dttm <= v.report_dt AND v.report_dt < h.end_dttm
)
SELECT transaction_id, card_num, batch_date, transaction_date, terminal_city, prev_date, prev_city,
       epoch(transaction_date - prev_date) AS gap_seconds
FROM (SELECT *, lag(transaction_date) OVER w AS prev_date, lag(terminal_city) OVER w AS prev_city
      FROM with_city WINDOW w AS (PARTITION BY batch_date, card_num ORDER BY transaction_date, transaction_id, amount, oper_type, oper_result, terminal, _seq)) t
