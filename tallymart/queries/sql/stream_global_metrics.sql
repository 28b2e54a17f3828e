-- uses: message_texts from_topic typed good_messages loaded payments pairs mart
SELECT * FROM mart
