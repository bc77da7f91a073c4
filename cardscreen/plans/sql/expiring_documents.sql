SELECT DISTINCT * FROM (
  SELECT client_id, 'passport' AS document, passport_num AS document_id, passport_valid_to AS valid_to
  FROM bank_clients
  WHERE passport_valid_to BETWEEN DATE '2024-05-06' AND DATE '2024-05-06' + 30
  UNION ALL
  SELECT a.client, 'account', a.account, a.valid_to FROM bank_accounts a
  WHERE a.valid_to BETWEEN DATE '2024-05-06' AND DATE '2024-05-06' + 30
    AND EXISTS (SELECT 1 FROM bank_clients cl WHERE cl.client_id = a.client)
) t
