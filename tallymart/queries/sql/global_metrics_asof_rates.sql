-- uses: staged payments quotes
SELECT date_update, currency_from, round(sum(amount::DECIMAL(20, 0) * rate), 2)::DECIMAL(38, 2) AS amount_total,
       count(*) AS n_rows, count(*) - count(rate) AS n_unconverted
FROM (SELECT date_update, currency_code AS currency_from, amount,
             CASE WHEN currency_code = 420 THEN 1
                  ELSE (SELECT arg_max(rate, quoted_at) FROM quotes q
                        WHERE q.currency_code = p.currency_code AND q.currency_code_with = 420
                          AND q.quoted_at <= p.transaction_dt) END AS rate
      FROM dated_payments p)
GROUP BY ALL
