-- uses: csv_texts from_csv typed good_stored loaded
SELECT *, (sum(n_loaded) OVER (PARTITION BY run_date ORDER BY file_no))::BIGINT AS running_loaded
FROM (SELECT run_date, f.file_no, count(t.line_no) AS n_loaded
      FROM (SELECT file_no,
                   unnest(generate_series(DATE '2022-10-01', DATE '2022-10-31', INTERVAL 1 DAY))::DATE AS run_date
            FROM (SELECT DISTINCT file_no FROM transaction_csv_lines)) f
      LEFT JOIN transactions t ON t.file_no = f.file_no AND t.date_update = run_date
      GROUP BY ALL)
