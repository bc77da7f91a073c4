SELECT client_id,
  coalesce(last_name, '') || ' ' || coalesce(first_name, '') || ' ' || coalesce(patronymic, '') AS full_name
FROM bank_clients
