-- Each operation's first completion, paired with the day's closing rate.
pairs AS (
  SELECT p.*, amount::DECIMAL(20, 0) * ifnull(c.rate, 1) AS converted
  FROM (SELECT * FROM dated_payments
        WHERE operation_id <> ''
        QUALIFY row_number() OVER (PARTITION BY operation_id
                                   ORDER BY transaction_dt, date_update, currency_code, amount,
                                            account_number_from) = 1) p
  LEFT JOIN (SELECT * FROM closing WHERE currency_code_with = 420) c
    ON c.currency_code = p.currency_code AND c.rate_date = p.date_update
)
