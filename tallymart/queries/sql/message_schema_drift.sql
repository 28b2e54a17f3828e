-- uses: message_texts
WITH known AS (SELECT * FROM message_texts WHERE object_type IN ('TRANSACTION', 'CURRENCY')),
members AS (
  SELECT object_type, received_at, 'top' AS field_level, doc AS holder, unnest(json_keys(doc)) AS field_name FROM known
  UNION ALL
  SELECT object_type, received_at, 'payload', record, unnest(json_keys(record)) FROM known WHERE fault IS NULL
)
SELECT object_type, field_level, field_name,
       CASE json_type(holder, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
         WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
         WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS value_kind,
       count(*) AS n_messages, min(received_at) AS first_seen, max(received_at) AS last_seen,
       CASE WHEN field_level = 'top' THEN field_name IN ('object_type', 'payload')
            WHEN object_type = 'CURRENCY'
              THEN field_name IN ('date_update', 'currency_code', 'currency_code_with', 'currency_with_div')
            ELSE field_name IN ('operation_id', 'account_number_from', 'account_number_to', 'currency_code', 'country',
                                'status', 'transaction_type', 'amount', 'transaction_dt') END AS is_declared
FROM members
GROUP BY ALL
