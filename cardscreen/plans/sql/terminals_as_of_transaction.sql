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
chosen AS (
  SELECT v.*, (SELECT max(c.snapshot_date) FROM te_checks c
               WHERE c.accepted AND c.snapshot_date <= CAST(v.transaction_date AS DATE)) AS snapshot_date
  FROM valid v
)
SELECT c.transaction_id, c.transaction_date, c.terminal, c.snapshot_date, a.terminal_type, a.terminal_city,
       a.terminal_address
FROM chosen c LEFT JOIN te_acc a ON a.terminal_id = c.terminal AND a.snapshot_date = c.snapshot_date
