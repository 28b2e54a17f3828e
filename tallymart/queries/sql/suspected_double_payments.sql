-- uses: staged payments distinct_payments
SELECT p.*, count(*) AS n_twins,
       first(twin.operation_id ORDER BY twin.transaction_dt, twin.operation_id) AS first_twin_id
FROM distinct_payments p
JOIN distinct_payments twin USING (account_number_from, account_number_to, currency_code, amount)
WHERE twin.operation_id <> p.operation_id AND twin.transaction_dt >= p.transaction_dt - INTERVAL 60 SECONDS
  AND (twin.transaction_dt, twin.operation_id) < (p.transaction_dt, p.operation_id)
GROUP BY ALL
