-- Each payment with every quote of its day into the reporting currency, or once without one.
pairs AS (
  SELECT p.operation_id, p.account_number_from, p.account_number_to, p.date_update, p.currency_code, p.country,
         p.transaction_type, p.amount, r.rate_dt, ifnull(r.currency_with_div, 1)::DECIMAL(18, 6) AS rate,
         r.currency_with_div IS NULL AS rate_defaulted, (p.amount::DECIMAL(20, 0) * rate)::DECIMAL(38, 6) AS converted
  FROM payments p
  LEFT JOIN (SELECT * FROM rates WHERE currency_code_with = 420) r
    ON r.currency_code = p.currency_code AND r.rate_dt::DATE = p.date_update
)
