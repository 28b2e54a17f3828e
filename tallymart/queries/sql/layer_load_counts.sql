-- uses: raw_texts from_raw typed good_stored staged payments pairs mart
SELECT table_name, business_day, count(*) AS n_rows
FROM (SELECT t.source_table AS table_name, coalesce(g.date_update, g.rate_dt::DATE) AS business_day
      FROM typed t LEFT JOIN good g USING (record_no)
      UNION ALL SELECT 'staging_transactions', date_update FROM transactions
      UNION ALL SELECT 'staging_currencies', rate_dt::DATE FROM rates
      UNION ALL SELECT 'global_metrics', date_update FROM mart)
GROUP BY ALL
