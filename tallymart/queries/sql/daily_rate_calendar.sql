-- uses: staged quotes
SELECT d.*, c.rate, c.quoted_at, (d.rate_date - c.rate_date)::INTEGER AS age_days
FROM (SELECT currency_code, currency_code_with,
             unnest(generate_series(min(rate_date), (SELECT max(rate_date) FROM closing), INTERVAL 1 DAY))::DATE
               AS rate_date
      FROM closing
      GROUP BY currency_code, currency_code_with) d
ASOF JOIN closing c
  ON c.currency_code = d.currency_code AND c.currency_code_with = d.currency_code_with AND d.rate_date >= c.rate_date
