SELECT operation_id,
       concat_ws(',', CASE WHEN count(DISTINCT account_number_from) > 1 THEN 'account_number_from' END,
                 CASE WHEN count(DISTINCT account_number_to) > 1 THEN 'account_number_to' END,
                 CASE WHEN count(DISTINCT currency_code) > 1 THEN 'currency_code' END,
                 CASE WHEN count(DISTINCT amount) > 1 THEN 'amount' END) AS disputed_fields,
       count(*) AS n_rows, count(*) FILTER (status = 'done') AS n_done, min(amount) AS min_amount,
       max(amount) AS max_amount
FROM staging_transactions
WHERE operation_id <> ''
GROUP BY operation_id
HAVING disputed_fields <> ''
