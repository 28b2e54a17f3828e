-- uses: staged quotes
SELECT * REPLACE (round_trip::DOUBLE AS round_trip)
FROM (SELECT ab.rate_date, ab.currency_code AS currency_a, bc.currency_code AS currency_b,
             ca.currency_code AS currency_c, ab.rate::DECIMAL(38, 6) * bc.rate * ca.rate AS round_trip
      FROM closing ab
      JOIN closing bc ON bc.rate_date = ab.rate_date AND bc.currency_code = ab.currency_code_with
      JOIN closing ca ON ca.rate_date = ab.rate_date AND ca.currency_code = bc.currency_code_with
                     AND ca.currency_code_with = ab.currency_code)
WHERE currency_a < currency_b AND currency_a < currency_c AND currency_b <> currency_c
  AND round_trip NOT BETWEEN 0.99 AND 1.01
