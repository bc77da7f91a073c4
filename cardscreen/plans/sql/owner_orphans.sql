SELECT DISTINCT * FROM (
  SELECT 'card_without_account' AS kind, card_num AS id FROM bank_cards c
    WHERE NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account = c.account)
  UNION ALL
  SELECT 'account_without_card', account FROM bank_accounts a
    WHERE NOT EXISTS (SELECT 1 FROM bank_cards c WHERE c.account = a.account)
  UNION ALL
  SELECT 'account_without_client', account FROM bank_accounts a
    WHERE NOT EXISTS (SELECT 1 FROM bank_clients cl WHERE cl.client_id = a.client)
  UNION ALL
  SELECT 'client_without_account', client_id FROM bank_clients cl
    WHERE NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.client = cl.client_id)
) t WHERE id IS NOT NULL
