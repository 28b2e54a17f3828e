-- uses: staged payments distinct_payments
SELECT transaction_dt::DATE AS business_day, currency_code, count(*) AS n_payments,
       count(*) FILTER (is_return) AS n_returns,
       sum(amount)::DECIMAL(38, 0) AS amount_all,
       coalesce(sum(amount) FILTER (is_return), 0)::DECIMAL(38, 0) AS amount_returned
FROM (SELECT *, account_number_from <> account_number_to AND EXISTS (
               SELECT 1 FROM distinct_payments q
               WHERE q.account_number_from = p.account_number_to AND q.account_number_to = p.account_number_from
                 AND q.currency_code = p.currency_code AND q.amount = p.amount AND q.transaction_dt < p.transaction_dt
                 AND q.transaction_dt >= p.transaction_dt - INTERVAL 24 HOURS) AS is_return
      FROM distinct_payments p)
GROUP BY ALL
