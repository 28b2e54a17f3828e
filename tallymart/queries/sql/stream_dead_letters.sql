-- uses: message_texts from_topic typed
SELECT partition_no, offset_no, coalesce(fault, if(missing_key IS NULL, 'bad_value', 'missing_key')) AS reason,
       coalesce(missing_key, bad_fields[1]) AS bad_field, message
FROM typed
WHERE fault IS NOT NULL OR missing_key IS NOT NULL OR len(bad_fields) > 0
