WITH lines AS MATERIALIZED (
  SELECT *, row_number() OVER () AS _seq,
    CAST(strptime(regexp_extract(file_name, '(\d{8})', 1), '%d%m%Y') AS DATE) AS batch_date,
    CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN CAST(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS ts,
    TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) AS amt
  FROM txn_files
),
valid AS (
  SELECT transaction_id, ts AS transaction_date, amt AS amount, card_num, oper_type, oper_result,
         terminal, file_name, batch_date, _seq
  FROM lines WHERE ts IS NOT NULL AND amt IS NOT NULL
),
kept AS (SELECT *, (batch_date + 1)::TIMESTAMP AS report_dt FROM valid WHERE oper_type <> 'DEPOSIT'),
steps AS (
  SELECT *,
    CASE WHEN lag(amount) OVER (PARTITION BY batch_date, card_num, oper_type
               ORDER BY transaction_date, transaction_id, amount, oper_type, oper_result, terminal, _seq)
              < amount THEN 1 ELSE 0 END AS up,
    CASE WHEN oper_result = 'SUCCESS' THEN 1 ELSE 0 END AS ok
  FROM kept
),
w AS (
  SELECT *,
    sum(up) OVER f AS rise_sum, sum(ok) OVER f AS ok_sum,
    lag(transaction_date, 3) OVER o AS third_prev_date
  FROM steps
  WINDOW o AS (PARTITION BY batch_date, card_num
               ORDER BY transaction_date, transaction_id, amount, oper_type, oper_result, terminal, _seq),
         f AS (PARTITION BY batch_date, card_num
               ORDER BY transaction_date, transaction_id, amount, oper_type, oper_result, terminal, _seq
               ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
)
SELECT transaction_id, card_num, batch_date, transaction_date, up, ok, rise_sum, ok_sum FROM w
