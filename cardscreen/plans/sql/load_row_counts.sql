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
first_batch AS (SELECT transaction_id, min(batch_date) AS fb FROM valid
                WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
files AS (SELECT file_name, any_value(batch_date) AS batch_date, count(*) AS n FROM lines GROUP BY file_name),
ok AS (
  SELECT v.file_name, count(*) AS loaded, count(*) FILTER (WHERE v.batch_date > f.fb) AS redelivered
  FROM valid v LEFT JOIN first_batch f ON v.transaction_id = f.transaction_id GROUP BY v.file_name
)
SELECT f.file_name, f.batch_date, coalesce(ok.loaded, 0) AS loaded,
       f.n - coalesce(ok.loaded, 0) AS quarantined, coalesce(ok.redelivered, 0) AS redelivered
FROM files f LEFT JOIN ok ON f.file_name = ok.file_name
