-- uses: raw_texts from_raw typed good_stored loaded
WITH by_run AS (
  SELECT CASE WHEN loaded_at >= DATE '2022-10-21' THEN 3
              WHEN loaded_at >= DATE '2022-10-11' THEN 2 ELSE 1 END AS run_no,
         coalesce(date_update, rate_dt::DATE) AS business_day, *
  FROM good
), brought AS (
  SELECT run_no, business_day, count(*) FILTER (kind = 'TRANSACTION') AS n_new_transactions,
         count(*) FILTER (kind = 'CURRENCY') AS n_new_rates
  FROM by_run
  GROUP BY ALL
)
SELECT b.run_no, b.business_day AS date_update, n_new_transactions, n_new_rates, count(p.status) AS n_done,
       count(DISTINCT p.account_number_from) AS n_senders
FROM brought b
LEFT JOIN (SELECT * FROM by_run WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0) p
  ON p.business_day = b.business_day AND p.run_no <= b.run_no
GROUP BY ALL
