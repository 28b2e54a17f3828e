-- The good records, and the stored rows, in the layout that shows both staging tables side by side.
incoming AS (
  SELECT CASE kind WHEN 'TRANSACTION' THEN 'transactions' ELSE 'currencies' END AS target_table, operation_id,
         account_number_from, account_number_to, currency_code, country, status, transaction_type, amount,
         transaction_dt, date_update, rate_dt, currency_code_with, currency_with_div
  FROM good
),
already_stored AS (
  SELECT 'transactions' AS target_table, * FROM staging_transactions
  UNION ALL BY NAME
  SELECT 'currencies' AS target_table, date_update AS rate_dt, * EXCLUDE (date_update) FROM staging_currencies
)
