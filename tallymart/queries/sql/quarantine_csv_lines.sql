-- uses: csv_texts from_csv typed
SELECT source_table, file_no, line_no, bad_fields[1] AS bad_field, len(bad_fields)::INTEGER AS n_bad_fields, line_text
FROM typed
WHERE len(bad_fields) > 0
