-- uses: csv_texts from_csv typed good_stored loaded absent_rates
SELECT rate_dt AS date_update, * EXCLUDE (rate_dt) FROM absent_rates
