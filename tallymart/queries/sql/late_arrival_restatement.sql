-- uses: raw_texts from_raw typed good_stored loaded payments
SELECT date_update, currency_code, count(*) FILTER (NOT is_late) AS n_on_time, count(*) FILTER (is_late) AS n_late,
       coalesce(sum(amount) FILTER (NOT is_late), 0)::DECIMAL(38, 0) AS amount_on_time,
       coalesce(sum(amount) FILTER (is_late), 0)::DECIMAL(38, 0) AS amount_late,
       count(DISTINCT account_number_from) FILTER (NOT is_late) AS senders_on_time,
       count(DISTINCT account_number_from) AS senders_final, max(loaded_at) AS last_loaded_at
FROM (SELECT *, (loaded_at >= date_update + INTERVAL 1 DAY) IS TRUE AS is_late FROM payments)
GROUP BY ALL
HAVING n_late > 0
