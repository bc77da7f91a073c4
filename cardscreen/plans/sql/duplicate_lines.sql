SELECT file_name, transaction_id, transaction_date, amount, card_num, oper_type,
       oper_result, terminal, count(*) AS copies
FROM txn_files
GROUP BY file_name, transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal
HAVING count(*) >= 2
