-- uses: message_texts raw_texts csv_texts from_all_feeds typed
SELECT nullif(operation_id, '') AS operation_id, account_number_from, account_number_to, currency_code,
       nullif(country, '') AS country, nullif(status, '') AS status, nullif(transaction_type, '') AS transaction_type,
       amount, transaction_dt, date_update, count(*) FILTER (feed = 'topic') AS n_topic,
       count(*) FILTER (feed = 'raw') AS n_raw, count(*) FILTER (feed = 'csv') AS n_csv
FROM typed
WHERE kind = 'TRANSACTION' AND fault IS NULL AND len(bad_fields) = 0
  AND if(feed = 'raw', NOT lacks_time, missing_key IS NULL)
GROUP BY ALL
