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
owners AS (
  SELECT c.card_num, c.account, a.valid_to AS account_valid_to, c.create_dt, c.update_dt,
         a.client,
         coalesce(cl.last_name, '') || ' ' || coalesce(cl.first_name, '') || ' '
           || coalesce(cl.patronymic, '') AS full_name,
         cl.date_of_birth, cl.passport_num, cl.passport_valid_to, cl.phone
  FROM bank_cards c
  FULL JOIN bank_accounts a ON c.account = a.account
  FULL JOIN bank_clients cl ON a.client = cl.client_id
),
ident AS (SELECT card_num, passport_num AS passport, full_name AS fio, phone FROM owners
          WHERE card_num IS NOT NULL),
{terminal_history},
with_city AS (
  SELECT v.*, h.terminal_type, h.terminal_city, h.terminal_address FROM valid v
  LEFT JOIN te_hist h ON v.terminal = h.terminal_id AND h.deleted_flg = 0
    AND h.start_dttm <= v.report_dt AND v.report_dt < h.end_dttm
),
hop AS (
  SELECT *, lag(transaction_date) OVER w AS prev_date, lag(terminal_city) OVER w AS prev_city
  FROM with_city WINDOW w AS (PARTITION BY batch_date, card_num ORDER BY transaction_date, transaction_id, amount, oper_type, oper_result, terminal, _seq)
),
r4 AS (
  SELECT h.transaction_date AS event_dt, i.passport, i.fio, i.phone,
         'в разных городах в течение одного часа' AS event_type, h.report_dt
  FROM hop h LEFT JOIN ident i ON h.card_num = i.card_num
  WHERE h.prev_date IS NOT NULL AND h.transaction_date - h.prev_date <= INTERVAL 3600 SECOND
    AND h.terminal_city IS NOT NULL AND h.prev_city IS NOT NULL AND h.terminal_city <> h.prev_city
)
SELECT * FROM r4
