WITH lines AS (
  SELECT *,
    CAST(strptime(regexp_extract(file_name, '(\d{8})', 1), '%d%m%Y') AS DATE) AS batch_date,
    CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN CAST(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS ts,
    TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) AS amt
  FROM txn_files
),
valid AS (
  SELECT transaction_id, ts AS transaction_date, amt AS amount, card_num, oper_type, oper_result,
         terminal, file_name, batch_date
  FROM lines WHERE ts IS NOT NULL AND amt IS NOT NULL
),
latest AS (SELECT transaction_id, max(batch_date) AS batch_date FROM valid
           WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
cur AS (
  SELECT v.* FROM valid v JOIN latest l
    ON v.transaction_id = l.transaction_id AND v.batch_date = l.batch_date
  UNION ALL SELECT * FROM valid WHERE transaction_id IS NULL
)
SELECT card_num, CAST(transaction_date AS DATE) AS txn_day, count(*) AS txn_count,
       count(*) FILTER (WHERE oper_result = 'SUCCESS') AS success_count,
       CAST(coalesce(sum(amount) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS DECIMAL(28,2)) AS success_amount,
       count(*) FILTER (WHERE oper_type = 'DEPOSIT') AS deposit_count
FROM cur GROUP BY card_num, CAST(transaction_date AS DATE)
