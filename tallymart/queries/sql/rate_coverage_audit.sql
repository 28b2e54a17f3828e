-- uses: staged payments
SELECT t.*, count(r.rate_dt) AS n_quotes, min(currency_with_div) AS min_rate, max(currency_with_div) AS max_rate,
       CASE WHEN n_quotes = 0 AND t.currency_code = 420 THEN 'reporting_currency' WHEN n_quotes = 0 THEN 'missing'
            WHEN n_quotes > 1 THEN 'multiple' WHEN min_rate IS NULL THEN 'null_rate'
            WHEN min_rate <= 0 THEN 'not_positive' ELSE 'ok' END AS finding
FROM (SELECT date_update, currency_code, count(*) AS n_rows, coalesce(sum(amount), 0)::DECIMAL(38, 0) AS amount_sum
      FROM dated_payments
      GROUP BY ALL) t
LEFT JOIN (SELECT * FROM rates WHERE currency_code_with = 420) r
  ON r.currency_code = t.currency_code AND r.rate_dt::DATE = t.date_update
GROUP BY t.date_update, t.currency_code, n_rows, amount_sum
