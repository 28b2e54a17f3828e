transactions AS (SELECT * FROM staging_transactions),
rates AS (SELECT date_update AS rate_dt, * EXCLUDE (date_update) FROM staging_currencies)
