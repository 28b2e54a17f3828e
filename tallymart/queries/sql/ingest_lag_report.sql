-- uses: raw_texts from_raw typed good_stored loaded
SELECT source_table, load_day, count(*) AS n_records, min(lag) FILTER (nth * 100 >= n * 50) AS lag_p50,
       min(lag) FILTER (nth * 100 >= n * 95) AS lag_p95, min(lag) FILTER (nth * 100 >= n * 99) AS lag_p99,
       max(lag) AS lag_max, count(*) FILTER (lag < 0) AS n_negative, count(*) FILTER (lag > 3600) AS n_over_hour
FROM (SELECT *, row_number() OVER (PARTITION BY source_table, load_day ORDER BY lag) AS nth,
             count(*) OVER (PARTITION BY source_table, load_day) AS n
      FROM (SELECT source_table, loaded_at::DATE AS load_day,
                   date_diff('second', date_trunc('second', coalesce(transaction_dt, rate_dt)),
                             date_trunc('second', loaded_at)) AS lag
            FROM good
            WHERE loaded_at IS NOT NULL))
GROUP BY ALL
