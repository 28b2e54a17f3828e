-- uses: staged payments pairs
SELECT * EXCLUDE (country, transaction_type, converted), converted AS amount_converted FROM pairs
