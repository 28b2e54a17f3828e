distinct_payments AS (
  SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, amount, transaction_dt
  FROM payments
  WHERE operation_id <> '' AND currency_code IS NOT NULL AND amount IS NOT NULL AND transaction_dt IS NOT NULL
)
