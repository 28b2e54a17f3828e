-- uses: message_texts from_topic typed good_messages loaded payments
SELECT account_number, min(transaction_dt) AS session_start, max(transaction_dt) AS session_end, count(*) AS n_messages
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account_number ORDER BY transaction_dt) AS session_no
      FROM (SELECT account_number_from AS account_number, transaction_dt,
                   transaction_dt - INTERVAL 30 MINUTES
                     > lag(transaction_dt) OVER (PARTITION BY account_number_from ORDER BY transaction_dt)
                     AS after_pause
            FROM dated_payments))
GROUP BY account_number, session_no
