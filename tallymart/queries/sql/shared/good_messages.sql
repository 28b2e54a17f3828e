good AS (SELECT * FROM typed WHERE fault IS NULL AND missing_key IS NULL AND len(bad_fields) = 0)
