-- Each raw row with the reason why its envelope is unusable, and its record as JSON.
raw_texts AS (
  SELECT *, CASE WHEN json_exists(doc, '$.payload') THEN doc -> '$.payload' ELSE doc END AS record,
         CASE WHEN doc IS NULL THEN 'invalid_json'
              WHEN (doc ->> '$.object_type') IS DISTINCT FROM kind THEN 'wrong_type'
              WHEN json_type(doc, '$.payload') <> 'OBJECT' THEN 'bad_payload' END AS fault
  FROM (SELECT *, CASE WHEN json_type(try_cast(raw_json AS JSON)) = 'OBJECT' THEN try_cast(raw_json AS JSON) END AS doc
        FROM (SELECT 'raw_transactions' AS source_table, 'TRANSACTION' AS kind, * FROM raw_transactions
              UNION ALL
              SELECT 'raw_currencies', 'CURRENCY', * FROM raw_currencies))
)
