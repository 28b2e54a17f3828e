-- Each topic message with the reason why its envelope is unusable, and its record as JSON.
message_texts AS (
  SELECT partition_no, offset_no, received_at, message, doc, doc ->> '$.object_type' AS object_type,
         doc -> '$.payload' AS record,
         CASE WHEN doc IS NULL THEN 'invalid_json'
              WHEN coalesce(object_type, '') NOT IN ('TRANSACTION', 'CURRENCY') THEN 'unknown_type'
              WHEN json_type(doc, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload' END AS fault
  FROM (SELECT *, CASE WHEN json_type(try_cast(message AS JSON)) = 'OBJECT' THEN try_cast(message AS JSON) END AS doc
        FROM topic_messages)
)
