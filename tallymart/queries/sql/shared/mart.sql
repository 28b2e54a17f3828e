-- The ratio is rounded in whole numbers, since DuckDB divides decimals as doubles.
mart AS (
  SELECT date_update, currency_from, amount_total, n AS cnt_transactions,
         ((n * 20000 + senders) // (2 * senders) * 0.0001)::DECIMAL(18, 4) AS avg_transactions_per_account,
         senders AS cnt_accounts_make_transactions
  FROM (SELECT date_update, currency_code AS currency_from, round(sum(converted), 2)::DECIMAL(18, 2) AS amount_total,
               count(operation_id) AS n, count(DISTINCT account_number_from) AS senders
        FROM pairs
        WHERE date_update IS NOT NULL
        GROUP BY ALL)
)
