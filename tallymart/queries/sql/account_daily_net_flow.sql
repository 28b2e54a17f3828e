-- uses: staged payments
SELECT *, sum(amount_in - amount_out) OVER (PARTITION BY account_number, currency_code ORDER BY date_update)
            AS running_net
FROM (SELECT account_number, currency_code, date_update, coalesce(sum(received), 0)::DECIMAL(38, 0) AS amount_in,
             coalesce(sum(sent), 0)::DECIMAL(38, 0) AS amount_out
      FROM (SELECT account_number_to AS account_number, currency_code, date_update, amount AS received, 0 AS sent
            FROM dated_payments
            UNION ALL
            SELECT account_number_from, currency_code, date_update, 0, amount FROM dated_payments)
      GROUP BY ALL)
