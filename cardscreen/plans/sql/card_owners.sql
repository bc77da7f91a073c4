WITH owners AS (
  SELECT c.card_num, c.account, a.valid_to AS account_valid_to, c.create_dt, c.update_dt,
         a.client,
         coalesce(cl.last_name, '') || ' ' || coalesce(cl.first_name, '') || ' '
           || coalesce(cl.patronymic, '') AS full_name,
         cl.date_of_birth, cl.passport_num, cl.passport_valid_to, cl.phone
  FROM bank_cards c
  FULL JOIN bank_accounts a ON c.account = a.account
  FULL JOIN bank_clients cl ON a.client = cl.client_id
)
SELECT * FROM owners
