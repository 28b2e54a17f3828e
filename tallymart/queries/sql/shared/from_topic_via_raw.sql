records AS (
  SELECT object_type AS kind, CASE WHEN json_exists(doc, '$.payload') THEN record ELSE doc END AS record,
         CASE WHEN json_type(doc, '$.payload') <> 'OBJECT' THEN 'bad_payload' END AS fault, NULL::VARCHAR AS if_absent
  FROM message_texts
  WHERE object_type IN ('TRANSACTION', 'CURRENCY')
)
