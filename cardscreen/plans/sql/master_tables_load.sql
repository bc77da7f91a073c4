SELECT 'bank_clients' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE client_id IS NULL) AS null_key_count FROM bank_clients
UNION ALL
SELECT 'bank_accounts', count(*), count(*) FILTER (WHERE account IS NULL) FROM bank_accounts
UNION ALL
SELECT 'bank_cards', count(*), count(*) FILTER (WHERE card_num IS NULL) FROM bank_cards
