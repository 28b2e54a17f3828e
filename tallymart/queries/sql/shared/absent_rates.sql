absent_rates AS (
  SELECT rate_dt, currency_code, currency_code_with, arg_min(currency_with_div, line_no) AS currency_with_div
  FROM rates r
  WHERE NOT EXISTS (SELECT 1 FROM staging_currencies s
                    WHERE s.date_update = r.rate_dt AND s.currency_code = r.currency_code
                      AND s.currency_code_with = r.currency_code_with)
  GROUP BY ALL
)
