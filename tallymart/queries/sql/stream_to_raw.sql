-- uses: message_texts
SELECT CASE object_type WHEN 'TRANSACTION' THEN 'transactions' ELSE 'currencies' END AS target_table, object_type,
       message AS raw_json
FROM message_texts
WHERE object_type IN ('TRANSACTION', 'CURRENCY')
