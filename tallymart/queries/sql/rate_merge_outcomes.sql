-- uses: csv_texts from_csv typed good_stored loaded
WITH judged AS (
  SELECT line_no, currency_with_div AS rate,
         (SELECT list(s.currency_with_div) FROM staging_currencies s
          WHERE s.date_update = r.rate_dt AND s.currency_code = r.currency_code
            AND s.currency_code_with = r.currency_code_with) AS stored_rates,
         row_number() OVER same_key AS nth, first(currency_with_div) OVER same_key AS first_rate
  FROM rates r
  WINDOW same_key AS (PARTITION BY rate_dt, currency_code, currency_code_with ORDER BY line_no)
)
SELECT line_no,
       CASE WHEN stored_rates IS NOT NULL THEN 'already_stored'
            WHEN nth > 1 THEN 'repeated' ELSE 'inserted' END AS outcome,
       rate, coalesce(NOT list_contains(stored_rates, rate), rate <> first_rate) AS conflict
FROM judged
UNION ALL
SELECT line_no, 'bad', NULL, false FROM typed WHERE kind = 'CURRENCY' AND len(bad_fields) > 0
