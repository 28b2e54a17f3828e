-- uses: raw_texts from_raw typed good_stored loaded
SELECT id, operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
       amount, transaction_dt, date_update
FROM transactions
