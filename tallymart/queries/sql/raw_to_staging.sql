-- uses: raw_texts from_raw typed good_stored loaded staging_layout
SELECT * FROM incoming
WHERE coalesce(date_update, rate_dt::DATE) BETWEEN DATE '2022-10-01' AND DATE '2022-10-31'
UNION ALL BY NAME
SELECT * FROM already_stored
WHERE (coalesce(date_update, rate_dt::DATE) BETWEEN DATE '2022-10-01' AND DATE '2022-10-31') IS NOT TRUE
