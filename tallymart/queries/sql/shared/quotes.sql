-- Usable quotes, one per pair and time, and the last of them on each day.
quotes AS (
  SELECT currency_code, currency_code_with, rate_dt AS quoted_at, max(currency_with_div) AS rate
  FROM rates
  WHERE rate_dt IS NOT NULL AND currency_code IS NOT NULL AND currency_code_with IS NOT NULL AND currency_with_div > 0
  GROUP BY ALL
),
closing AS (
  SELECT *, quoted_at::DATE AS rate_date
  FROM quotes
  QUALIFY row_number() OVER (PARTITION BY currency_code, currency_code_with, quoted_at::DATE
                             ORDER BY quoted_at DESC) = 1
)
