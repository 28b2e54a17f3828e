-- uses: message_texts from_topic typed good_messages loaded
SELECT currency_code, currency_code_with, rate_dt AS quoted_at, currency_with_div
FROM rates
WHERE rate_dt IS NOT NULL AND currency_with_div > 0
QUALIFY row_number() OVER (PARTITION BY currency_code, currency_code_with
                           ORDER BY rate_dt DESC, received_at DESC, partition_no DESC, offset_no DESC) = 1
