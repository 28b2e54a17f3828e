transactions AS (SELECT * FROM good WHERE kind = 'TRANSACTION'),
rates AS (
  SELECT * FROM good WHERE kind = 'CURRENCY'
  QUALIFY row_number() OVER (PARTITION BY rate_dt, currency_code, currency_code_with ORDER BY line_no) = 1
)
