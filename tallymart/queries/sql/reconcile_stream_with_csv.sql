-- uses: message_texts csv_texts from_topic_and_csv typed good_messages loaded
WITH versions AS (
  SELECT operation_id, bool_or(feed = 'stream') AS in_stream, bool_or(feed = 'csv') AS in_csv
  FROM transactions
  WHERE status = 'done' AND operation_id <> ''
  GROUP BY operation_id, account_number_from, account_number_to, currency_code, amount, transaction_dt
)
SELECT operation_id,
       CASE WHEN NOT bool_or(in_csv) THEN 'only_stream' WHEN NOT bool_or(in_stream) THEN 'only_csv'
            ELSE 'differs' END AS finding,
       count(*) FILTER (in_stream) AS n_stream_versions, count(*) FILTER (in_csv) AS n_csv_versions,
       count(*) FILTER (in_stream AND in_csv) AS n_shared_versions
FROM versions
GROUP BY operation_id
HAVING n_shared_versions < count(*)
