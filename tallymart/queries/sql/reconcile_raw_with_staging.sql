-- uses: raw_texts from_raw typed good_stored loaded
WITH from_raw AS (
  SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
         amount, transaction_dt
  FROM transactions
), from_staging AS (SELECT * EXCLUDE (date_update) FROM staging_transactions)
SELECT transaction_dt::DATE AS business_day, count(*) FILTER (side <> 'staging') AS n_raw,
       count(*) FILTER (side <> 'raw') AS n_staging, count(*) FILTER (side = 'both') AS n_matched,
       count(*) FILTER (side = 'raw') AS n_only_raw, count(*) FILTER (side = 'staging') AS n_only_staging
FROM (SELECT 'both' AS side, * FROM (FROM from_raw INTERSECT ALL FROM from_staging)
      UNION ALL SELECT 'raw', * FROM (FROM from_raw EXCEPT ALL FROM from_staging)
      UNION ALL SELECT 'staging', * FROM (FROM from_staging EXCEPT ALL FROM from_raw))
GROUP BY ALL
