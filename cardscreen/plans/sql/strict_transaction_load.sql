WITH judged AS (
  SELECT file_name,
    NOT coalesce(regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 AND try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS bad_date,
    TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) IS NULL AS bad_amount
  FROM txn_files
)
SELECT file_name, CASE WHEN bool_or(bad_date OR bad_amount) THEN 'aborted' ELSE 'loaded' END AS outcome,
       count(*) AS lines, count(*) FILTER (WHERE bad_date) AS bad_dates, count(*) FILTER (WHERE bad_amount) AS bad_amounts,
       CASE WHEN bool_or(bad_date OR bad_amount) THEN 0 ELSE count(*) END AS loaded_rows
FROM judged GROUP BY file_name
