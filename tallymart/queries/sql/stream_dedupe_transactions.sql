-- uses: message_texts from_topic typed good_messages loaded
SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
       amount, transaction_dt, date_update
FROM transactions
