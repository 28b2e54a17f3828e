-- uses: staged payments pairs
WITH daily AS (
  SELECT date_update, currency_code AS currency_from,
         round(coalesce(sum(converted), 0), 2)::DECIMAL(38, 2) AS amount_total
  FROM pairs
  WHERE date_update IS NOT NULL
  GROUP BY ALL
)
SELECT d.*, d.amount_total - coalesce(sum(e.amount_total) FILTER (e.date_update = d.date_update - 1), 0) AS day_change,
       sum(e.amount_total) FILTER (e.date_update >= d.date_update - 6) AS total_7d,
       sum(e.amount_total) FILTER (e.date_update >= date_trunc('month', d.date_update)) AS month_to_date,
       (rank() OVER (PARTITION BY d.date_update ORDER BY d.amount_total DESC))::INTEGER AS day_rank
FROM daily d
JOIN daily e ON e.currency_from IS NOT DISTINCT FROM d.currency_from AND e.date_update <= d.date_update
GROUP BY d.date_update, d.currency_from, d.amount_total
