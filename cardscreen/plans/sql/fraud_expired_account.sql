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
pairs AS (
  SELECT v.transaction_date, (v.batch_date + 1)::TIMESTAMP AS report_dt, o.passport_num, o.full_name, o.phone
  FROM valid v JOIN owners o ON v.card_num = o.card_num
  WHERE CAST(v.transaction_date AS DATE) > o.account_valid_to
)
SELECT min(transaction_date) AS event_dt, passport_num AS passport, full_name AS fio, phone,
       'не действующий договор' AS event_type, report_dt
FROM pairs GROUP BY report_dt, passport_num, full_name, phone
