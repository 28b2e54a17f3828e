SELECT source_table, date_trunc('hour', loaded_at) AS load_hour, count(*) AS n_rows,
       count(*) FILTER (copy_no > 1 AND raw_json IS NOT NULL) AS n_repeats
FROM (SELECT *, row_number() OVER (PARTITION BY source_table, raw_json ORDER BY loaded_at NULLS LAST) AS copy_no
      FROM (SELECT 'raw_transactions' AS source_table, * FROM raw_transactions
            UNION ALL
            SELECT 'raw_currencies', * FROM raw_currencies))
GROUP BY ALL
