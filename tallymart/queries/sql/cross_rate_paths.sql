-- uses: staged quotes
WITH RECURSIVE steps AS (
  SELECT rate_date, source, target, arg_min(rate, is_inverse) AS rate
  FROM (SELECT rate_date, currency_code AS source, currency_code_with AS target, rate::DOUBLE AS rate, 0 AS is_inverse
        FROM closing
        UNION ALL
        SELECT rate_date, currency_code_with, currency_code, 1 / rate::DOUBLE, 1 FROM closing)
  GROUP BY ALL
), walks (rate_date, currency, n_steps) AS (
  SELECT rate_date, 420, 0 FROM steps
  UNION
  SELECT s.rate_date, s.source, n_steps + 1
  FROM walks w JOIN steps s ON s.rate_date = w.rate_date AND s.target = w.currency
  WHERE n_steps < (SELECT count(DISTINCT source) FROM steps)
), distances AS (
  SELECT rate_date, currency, min(n_steps) AS n_steps FROM walks GROUP BY ALL
), shortest (rate_date, codes, rate) AS (
  SELECT DISTINCT rate_date, [420], 1::DOUBLE FROM steps
  UNION ALL
  SELECT s.rate_date, list_prepend(s.source, codes), s.rate * c.rate
  FROM shortest c
  JOIN steps s ON s.rate_date = c.rate_date AND s.target = codes[1]
  JOIN distances d ON d.rate_date = s.rate_date AND d.currency = s.source AND d.n_steps = len(codes)
)
SELECT s.rate_date, source AS currency_code, array_to_string(codes, '>') AS path,
       (len(codes) - 1)::INTEGER AS n_steps, rate
FROM (SELECT DISTINCT rate_date, source FROM steps WHERE source <> 420) s
LEFT JOIN shortest c ON c.rate_date = s.rate_date AND codes[1] = source
QUALIFY row_number() OVER (PARTITION BY s.rate_date, source ORDER BY codes) = 1
