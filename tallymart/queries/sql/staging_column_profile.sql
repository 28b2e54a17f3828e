WITH cells AS (
  SELECT 'staging_transactions' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_transactions)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'staging_currencies', *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_currencies)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
  SELECT table_name, column_name, cell, count(*) AS n,
         CASE WHEN regexp_matches(column_name, '^(account|currency|amount)') THEN cell::DECIMAL(38, 6) END AS number,
         CASE WHEN column_name IN ('transaction_dt', 'date_update') THEN split_part(cell, '.', 1) ELSE cell END AS shown
  FROM cells
  GROUP BY table_name, column_name, cell
)
SELECT table_name, column_name, sum(n)::BIGINT AS n_rows, coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS n_null,
       count(cell) AS n_distinct, first(shown ORDER BY n DESC, number, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY ALL
