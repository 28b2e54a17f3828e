SELECT date_update, currency_code,
       CASE WHEN date_update IS NULL THEN 'no_date'
            WHEN account_number_from IS NULL OR account_number_to IS NULL THEN 'no_account'
            WHEN account_number_from <= 0 OR account_number_to <= 0 THEN 'test_account'
            WHEN status IS DISTINCT FROM 'done' THEN 'not_done'
            ELSE 'counted' END AS outcome,
       count(*) AS n_rows, count(*) - count(operation_id) AS n_without_id,
       coalesce(sum(amount), 0)::DECIMAL(38, 0) AS amount_sum
FROM staging_transactions
GROUP BY ALL
