good AS (SELECT * FROM typed WHERE fault IS NULL AND NOT lacks_time AND len(bad_fields) = 0)
