records AS (
  SELECT 'stream' AS feed, object_type AS kind, record, fault, NULL::VARCHAR AS if_absent FROM message_texts
  UNION ALL
  SELECT 'csv', kind, record, NULL, '' FROM csv_texts
)
