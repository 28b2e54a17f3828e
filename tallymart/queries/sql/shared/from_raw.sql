records AS (SELECT *, NULL::VARCHAR AS if_absent FROM raw_texts)
