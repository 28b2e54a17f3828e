-- uses: message_texts from_topic typed good_messages loaded
SELECT partition_no, limit_seconds, count(*) AS n_messages,
       count(*) FILTER (delay > limit_seconds::BIGINT * 1000000) AS n_late
FROM (SELECT *, unnest([0, 10, 60, 600, 3600, 86400, 604800]) AS limit_seconds
      FROM (SELECT partition_no, epoch_us(max(transaction_dt) OVER earlier) - epoch_us(transaction_dt) AS delay
            FROM transactions
            WHERE transaction_dt IS NOT NULL
            WINDOW earlier AS (PARTITION BY partition_no ORDER BY offset_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))
GROUP BY ALL
