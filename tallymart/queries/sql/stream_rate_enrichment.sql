-- uses: message_texts from_topic typed good_messages loaded payments quotes
SELECT partition_no, offset_no, operation_id, p.currency_code, amount, quoted_at, rate,
       (amount::DECIMAL(20, 0) * ifnull(rate, 1))::DECIMAL(38, 6) AS amount_converted
FROM payments p
LEFT JOIN (SELECT * FROM quotes WHERE currency_code_with = 420) q
  ON q.currency_code = p.currency_code AND quoted_at BETWEEN transaction_dt - INTERVAL 24 HOURS AND transaction_dt
QUALIFY row_number() OVER (PARTITION BY partition_no, offset_no ORDER BY quoted_at DESC) = 1
