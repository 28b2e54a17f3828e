-- uses: staged payments
WITH activity AS (
  SELECT DISTINCT account_number_from AS account, date_update AS active_on,
         min(date_update) OVER (PARTITION BY account_number_from) AS first_on
  FROM dated_payments
)
SELECT date_update, count(DISTINCT account) FILTER (active_on = date_update) AS active_1d,
       count(DISTINCT account) FILTER (active_on > date_update - 7) AS active_7d, count(DISTINCT account) AS active_30d,
       count(DISTINCT account) FILTER (first_on = date_update) AS n_new
FROM (SELECT DISTINCT date_update FROM dated_payments)
JOIN activity ON active_on BETWEEN date_update - 29 AND date_update
GROUP BY ALL
