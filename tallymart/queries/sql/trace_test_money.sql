WITH RECURSIVE moves AS (
  SELECT account_number_from AS sender, account_number_to AS receiver, transaction_dt
  FROM staging_transactions
  WHERE status = 'done' AND amount > 0 AND transaction_dt IS NOT NULL AND account_number_to > 0
), arrivals (account_number, arrived_at, is_direct) AS (
  SELECT receiver, transaction_dt, true FROM moves WHERE sender <= 0
  UNION
  SELECT receiver, transaction_dt, false
  FROM arrivals JOIN moves ON sender = account_number AND transaction_dt >= arrived_at
)
SELECT account_number, min(arrived_at) AS reached_at, min(arrived_at) FILTER (is_direct) AS first_direct_at
FROM arrivals
GROUP BY ALL
