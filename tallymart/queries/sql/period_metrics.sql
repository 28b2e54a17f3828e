-- uses: staged payments pairs
SELECT grain, period_start, currency_from, amount_total, n AS cnt_transactions,
       ((n * 20000 + senders) // (2 * senders) * 0.0001)::DECIMAL(18, 4) AS avg_transactions_per_account,
       senders AS cnt_accounts_make_transactions
FROM (SELECT grain,
             CASE grain WHEN 'week' THEN date_trunc('week', date_update)
                        WHEN 'month' THEN date_trunc('month', date_update) END::DATE AS period_start,
             currency_code AS currency_from, round(sum(converted), 2)::DECIMAL(38, 2) AS amount_total,
             count(operation_id) AS n, count(DISTINCT account_number_from) AS senders
      FROM (SELECT *, unnest(['week', 'month', 'all']) AS grain FROM pairs WHERE date_update IS NOT NULL)
      GROUP BY ALL)
