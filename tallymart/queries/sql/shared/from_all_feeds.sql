records AS (
  SELECT 'topic' AS feed, object_type AS kind, record, fault, NULL::VARCHAR AS if_absent FROM message_texts
  UNION ALL
  SELECT 'raw', kind, record, fault, NULL FROM raw_texts
  UNION ALL
  SELECT 'csv', kind, record, NULL, '' FROM csv_texts
)
