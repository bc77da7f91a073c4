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
latest AS (SELECT transaction_id, max(batch_date) AS batch_date FROM valid
           WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
cur AS (
  SELECT v.* FROM valid v JOIN latest l
    ON v.transaction_id = l.transaction_id AND v.batch_date = l.batch_date
  UNION ALL SELECT * FROM valid WHERE transaction_id IS NULL
),
chosen AS (
  SELECT c.*, (SELECT max(k.snapshot_date) FROM te_checks k
               WHERE k.accepted AND k.snapshot_date <= CAST(c.transaction_date AS DATE)) AS snapshot_date
  FROM cur c
)
SELECT a.terminal_city, date_trunc('hour', c.transaction_date) AS hour_start, count(*) AS txn_count,
       CAST(coalesce(sum(c.amount) FILTER (WHERE c.oper_result = 'SUCCESS'), 0) AS DECIMAL(28,2)) AS success_amount
FROM chosen c LEFT JOIN te_acc a ON a.terminal_id = c.terminal AND a.snapshot_date = c.snapshot_date
GROUP BY a.terminal_city, date_trunc('hour', c.transaction_date)
