WITH operations AS (
  SELECT min(transaction_dt)::DATE AS start_day, bool_or(status = 'blocked') AS was_blocked,
         (epoch_us(min(transaction_dt) FILTER (status = 'done')) - epoch_us(min(transaction_dt))) // 1000000 AS duration
  FROM staging_transactions
  WHERE status IS NOT NULL AND transaction_dt IS NOT NULL AND operation_id <> ''
  GROUP BY operation_id
)
SELECT start_day, count(*) AS n_operations, count(duration) AS n_done,
       count(*) FILTER (duration IS NULL AND was_blocked) AS n_blocked,
       count(*) FILTER (duration IS NULL AND NOT was_blocked) AS n_open,
       min(duration) FILTER (nth * 100 >= n * 50) AS seconds_p50,
       min(duration) FILTER (nth * 100 >= n * 95) AS seconds_p95
FROM (SELECT *, row_number() OVER (PARTITION BY start_day ORDER BY duration) AS nth,
             count(duration) OVER (PARTITION BY start_day) AS n
      FROM operations)
GROUP BY ALL
