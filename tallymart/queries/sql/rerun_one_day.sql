-- uses: raw_texts from_raw typed good_stored staging_layout one_day_replaced payments pairs mart
SELECT * FROM mart
