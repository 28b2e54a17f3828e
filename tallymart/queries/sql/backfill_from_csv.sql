-- uses: csv_texts from_csv typed good_stored loaded_first_rates payments pairs mart
SELECT * FROM mart WHERE date_update BETWEEN DATE '2022-10-01' AND DATE '2022-10-31'
