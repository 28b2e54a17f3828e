replaced AS (
  SELECT * FROM incoming WHERE coalesce(date_update, rate_dt::DATE) = DATE '2022-10-14'
  UNION ALL BY NAME
  SELECT * FROM already_stored WHERE coalesce(date_update, rate_dt::DATE) IS DISTINCT FROM DATE '2022-10-14'
),
transactions AS (SELECT * FROM replaced WHERE target_table = 'transactions'),
rates AS (SELECT * FROM replaced WHERE target_table = 'currencies')
