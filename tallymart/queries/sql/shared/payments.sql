payments AS (SELECT * FROM transactions WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0),
dated_payments AS (SELECT * FROM payments WHERE date_update IS NOT NULL)
