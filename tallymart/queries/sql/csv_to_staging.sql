-- uses: csv_texts from_csv typed good_stored loaded staging_layout absent_rates
SELECT * FROM incoming WHERE date_update BETWEEN DATE '2022-10-01' AND DATE '2022-10-31'
UNION ALL BY NAME
SELECT * FROM already_stored WHERE (date_update BETWEEN DATE '2022-10-01' AND DATE '2022-10-31') IS NOT TRUE
UNION ALL BY NAME
SELECT 'currencies' AS target_table, * FROM absent_rates
