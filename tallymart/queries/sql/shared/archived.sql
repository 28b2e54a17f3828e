transactions AS (SELECT * FROM archive_transactions),
rates AS (SELECT date_update AS rate_dt, * EXCLUDE (date_update) FROM archive_currencies)
