erased AS (SELECT account_number FROM erasure_requests WHERE account_number > 0),
judged AS (
  SELECT *, (account_number_from IN (FROM erased) OR account_number_to IN (FROM erased)) IS TRUE AS goes
  FROM staging_transactions
),
transactions AS (SELECT * FROM judged WHERE NOT goes),
rates AS (SELECT date_update AS rate_dt, * EXCLUDE (date_update) FROM staging_currencies)
