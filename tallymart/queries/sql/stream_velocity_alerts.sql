-- uses: message_texts from_topic typed good_messages loaded
SELECT account_number, window_start, count(DISTINCT operation_id) AS n_operations
FROM (SELECT account_number_from AS account_number, operation_id,
             time_bucket(INTERVAL 5 MINUTES, transaction_dt) - to_minutes(unnest([0, 5])) AS window_start
      FROM transactions
      WHERE transaction_dt IS NOT NULL AND operation_id <> '' AND account_number_from > 0 AND account_number_to > 0)
GROUP BY ALL
HAVING n_operations >= 5
