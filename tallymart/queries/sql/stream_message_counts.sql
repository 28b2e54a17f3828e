-- uses: message_texts
SELECT time_bucket(INTERVAL 10 SECONDS, received_at) AS window_start,
       CASE fault WHEN 'invalid_json' THEN 'invalid' WHEN 'unknown_type' THEN 'other'
                  ELSE object_type END AS message_type,
       count(*) AS n_messages
FROM message_texts
GROUP BY ALL
