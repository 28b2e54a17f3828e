-- uses: message_texts from_topic typed good_messages loaded payments
SELECT date_trunc('hour', transaction_dt) AS hour_start, currency_code AS currency_from, count(*) AS cnt_transactions,
       round(sum(amount::DECIMAL(20, 0) * ifnull(rate, 1)), 2)::DECIMAL(38, 2) AS amount_total
FROM (SELECT *, (SELECT first(s.currency_with_div ORDER BY s.date_update DESC, s.currency_with_div DESC)
                 FROM staging_currencies s
                 WHERE s.currency_code = p.currency_code AND s.currency_code_with = 420
                   AND s.date_update::DATE = p.date_update AND s.currency_with_div > 0) AS rate
      FROM dated_payments p)
GROUP BY ALL
