-- uses: raw_texts from_raw typed good_stored loaded
SELECT id, rate_dt AS date_update, currency_code, currency_code_with, currency_with_div FROM rates
