WITH ordered AS (
  SELECT operation_id, status, transaction_dt, row_number() OVER in_order AS nth, lag(status) OVER in_order AS previous
  FROM staging_transactions
  WHERE status IS NOT NULL AND transaction_dt IS NOT NULL AND operation_id <> ''
  WINDOW in_order AS (
    PARTITION BY operation_id
    ORDER BY transaction_dt, list_position(['queued', 'processing', 'done', 'blocked', 'reversed'], status), status)
)
SELECT operation_id, (row_number() OVER changes)::INTEGER AS version_no, status, transaction_dt AS valid_from,
       lead(transaction_dt) OVER changes AS valid_to
FROM ordered
WHERE status IS DISTINCT FROM previous
WINDOW changes AS (PARTITION BY operation_id ORDER BY nth)
