-- uses: staged payments
SELECT currency_to, date_update, currency_from, amount_total, n AS cnt_transactions,
       ((n * 20000 + senders) // (2 * senders) * 0.0001)::DECIMAL(18, 4) AS avg_transactions_per_account,
       senders AS cnt_accounts_make_transactions
FROM (SELECT currency_to, date_update, p.currency_code AS currency_from,
             round(sum(amount::DECIMAL(20, 0) * ifnull(currency_with_div, 1)), 2)::DECIMAL(18, 2) AS amount_total,
             count(operation_id) AS n, count(DISTINCT account_number_from) AS senders
      FROM (SELECT *, unnest(list_distinct(list_append((SELECT list(DISTINCT currency_code_with) FROM rates), 420)))
                        AS currency_to
            FROM dated_payments) p
      LEFT JOIN rates r
        ON r.currency_code = p.currency_code AND r.currency_code_with = currency_to AND r.rate_dt::DATE = date_update
      GROUP BY ALL)
