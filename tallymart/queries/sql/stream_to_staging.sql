-- uses: message_texts from_topic typed good_messages loaded staging_layout
SELECT * FROM incoming
