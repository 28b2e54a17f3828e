-- uses: raw_texts from_raw typed
SELECT source_table, id, coalesce(fault, CASE WHEN lacks_time THEN 'no_time' ELSE 'bad_value' END) AS reason,
       CASE WHEN reason = 'bad_value' THEN bad_fields[1] END AS bad_field, raw_json
FROM typed
WHERE fault IS NOT NULL OR lacks_time OR len(bad_fields) > 0
