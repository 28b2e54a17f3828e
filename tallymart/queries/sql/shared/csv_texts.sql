-- Each CSV record as JSON, its cells named by the header of its file.
csv_cells AS (
  SELECT *, [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
             FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
  FROM (SELECT 'transaction_csv_lines' AS source_table, 'TRANSACTION' AS kind, * FROM transaction_csv_lines
        UNION ALL BY NAME
        SELECT 'rate_csv_lines' AS source_table, 'CURRENCY' AS kind, * FROM rate_csv_lines)
),
csv_texts AS (
  SELECT source_table, kind, file_no, line_no, line_text, to_json(map(names, list_resize(cells, len(names)))) AS record
  FROM (SELECT *, first(cells) OVER in_file AS names, row_number() OVER in_file AS nth
        FROM csv_cells
        WINDOW in_file AS (PARTITION BY source_table, file_no ORDER BY line_no))
  WHERE nth > 1 AND line_text <> ''
)
