-- uses: csv_texts from_csv typed good_stored loaded
SELECT file_no, line_no,
       operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
       amount, transaction_dt, date_update
FROM transactions
