records AS (SELECT *, object_type AS kind, NULL::VARCHAR AS if_absent FROM message_texts)
