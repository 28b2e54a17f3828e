-- uses: staged payments quotes
WITH totals AS (
  SELECT date_update, currency_code AS currency_from, coalesce(sum(amount), 0)::DECIMAL(38, 0) AS amount_own
  FROM dated_payments
  GROUP BY ALL
), rated AS (
  SELECT t.*, arg_max(rate, quoted_at) FILTER (quoted_at::DATE <= date_update) AS current_rate,
         arg_max(rate, quoted_at) FILTER (quoted_at::DATE <= DATE '2022-10-01') AS base_rate
  FROM totals t
  LEFT JOIN (SELECT * FROM quotes WHERE currency_code_with = 420) ON currency_code = currency_from
  GROUP BY ALL
)
SELECT date_update, currency_from, amount_own,
       round(amount_own * if(currency_from = 420, 1, current_rate), 2)::DECIMAL(38, 2) AS amount_current,
       round(amount_own * if(currency_from = 420, 1, base_rate), 2)::DECIMAL(38, 2) AS amount_constant,
       amount_current - amount_constant AS rate_effect
FROM rated
