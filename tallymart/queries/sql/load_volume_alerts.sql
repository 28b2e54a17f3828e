-- uses: raw_texts from_raw typed good_stored loaded
WITH volumes AS (
  SELECT run_date, count(t.id) AS n_records
  FROM (SELECT unnest(generate_series(DATE '2022-09-24', DATE '2022-10-31', INTERVAL 1 DAY))::DATE AS run_date)
  LEFT JOIN transactions t ON t.date_update = run_date
  GROUP BY ALL
)
SELECT *, quantile_disc(n_records, 0.5) OVER (ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline,
       CASE WHEN n_records = 0 THEN 'empty' WHEN n_records < baseline / 2 THEN 'low'
            WHEN n_records > baseline * 2 THEN 'high' ELSE 'none' END AS alert
FROM volumes
QUALIFY run_date >= DATE '2022-10-01'
