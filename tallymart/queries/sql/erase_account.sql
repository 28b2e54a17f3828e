-- uses: after_erasure payments pairs mart
WITH mentions AS (
  SELECT id, unnest(regexp_extract_all(raw_json, 'account_number_(?:from|to)[''":+\s\x0B]*([0-9]+)', 1)) AS digits
  FROM raw_transactions
)
SELECT layer, layer_day, count(*) FILTER (goes) AS n_removed, count(*) FILTER (NOT goes) AS n_kept
FROM (SELECT 'raw' AS layer, loaded_at::DATE AS layer_day,
             id IN (SELECT id FROM mentions WHERE try_cast(digits AS BIGINT) IN (FROM erased)) AS goes
      FROM raw_transactions
      UNION ALL
      SELECT 'staging', date_update, goes FROM judged)
GROUP BY ALL
UNION ALL BY NAME
SELECT 'mart' AS layer, date_update AS layer_day, * EXCLUDE (date_update) FROM mart
