-- uses: staged payments pairs
SELECT grouping(date_update, country, transaction_type)::INTEGER AS rolled_up, date_update, country, transaction_type,
       round(sum(converted), 2)::DECIMAL(38, 2) AS amount_total, count(operation_id) AS cnt_transactions,
       count(DISTINCT account_number_from) AS cnt_accounts_make_transactions
FROM (SELECT * FROM pairs WHERE date_update IS NOT NULL)
GROUP BY CUBE (date_update, country, transaction_type)
HAVING count(*) > 0
