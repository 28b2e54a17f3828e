records AS (SELECT *, NULL::VARCHAR AS fault, '' AS if_absent FROM csv_texts)
