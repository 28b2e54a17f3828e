-- uses: staged payments
SELECT date_update, currency_code,
       (row_number() OVER (PARTITION BY date_update, currency_code ORDER BY gross_amount DESC, account_number))::INTEGER
         AS sender_rank,
       account_number, gross_amount, n_rows,
       gross_amount::DOUBLE / nullif(sum(gross_amount) OVER (PARTITION BY date_update, currency_code), 0) AS gross_share
FROM (SELECT date_update, currency_code, account_number_from AS account_number,
             coalesce(sum(abs(amount::HUGEINT)), 0)::DECIMAL(38, 0) AS gross_amount, count(*) AS n_rows
      FROM dated_payments
      GROUP BY ALL)
QUALIFY sender_rank <= 10
