-- uses: raw_texts from_raw typed good_stored loaded
SELECT operation_id, status, amount, transaction_dt,
       CASE WHEN NOT from_raw THEN 'kept'
            WHEN bool_and(from_raw) OVER (PARTITION BY operation_id) THEN 'inserted'
            ELSE 'updated' END AS action
FROM (SELECT false AS from_raw, operation_id, status, amount, transaction_dt FROM staging_transactions
      UNION ALL
      SELECT true, operation_id, status, amount, transaction_dt FROM transactions)
WHERE operation_id <> '' AND transaction_dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY operation_id
                           ORDER BY transaction_dt DESC, from_raw, status NULLS LAST, amount NULLS LAST) = 1
