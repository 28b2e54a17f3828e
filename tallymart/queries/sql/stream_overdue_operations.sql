-- uses: message_texts from_topic typed good_messages loaded
WITH reports AS (SELECT * FROM transactions WHERE transaction_dt IS NOT NULL AND operation_id <> '')
SELECT operation_id, min(transaction_dt) AS started_at,
       min(transaction_dt) FILTER (status IN ('done', 'blocked')) AS finished_at
FROM reports
GROUP BY operation_id
HAVING coalesce(finished_at, (SELECT max(transaction_dt) FROM reports)) > started_at + INTERVAL 1 HOUR
