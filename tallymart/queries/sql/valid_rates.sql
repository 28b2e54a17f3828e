-- uses: message_texts from_topic typed good_messages loaded
SELECT partition_no, offset_no, rate_dt AS date_update, currency_code, currency_code_with, currency_with_div FROM rates
