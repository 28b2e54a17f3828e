-- uses: staged quotes
SELECT q.*, usual_rate, q.rate::DOUBLE / usual_rate::DOUBLE AS factor
FROM (SELECT DISTINCT currency_code, currency_code_with, date_update AS quoted_at, currency_with_div AS rate
      FROM staging_currencies) q,
LATERAL (SELECT quantile_disc(rate, 0.5) AS usual_rate, count(*) AS n_closes
         FROM (SELECT c.rate FROM closing c
               WHERE c.currency_code = q.currency_code AND c.currency_code_with = q.currency_code_with
                 AND c.rate_date < q.quoted_at::DATE
               ORDER BY c.rate_date DESC LIMIT 7))
WHERE n_closes >= 3 AND q.rate NOT BETWEEN usual_rate * 0.8 AND usual_rate * 1.2
