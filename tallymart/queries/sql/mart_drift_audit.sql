-- uses: archived payments pairs mart
WITH sides AS (
  SELECT 'stored' AS side, * FROM archive_global_metrics
  UNION ALL SELECT 'fresh', * FROM mart
  UNION ALL SELECT 'matched', * FROM (FROM mart INTERSECT FROM archive_global_metrics)
),
days AS (
  SELECT date_update, count(*) FILTER (side = 'stored') AS n_stored, count(*) FILTER (side = 'fresh') AS n_fresh,
         count(*) FILTER (side = 'matched') AS n_matched,
         ifnull(sum(amount_total) FILTER (side = 'stored'), 0) AS stored_total,
         ifnull(sum(amount_total) FILTER (side = 'fresh'), 0) AS fresh_total
  FROM sides
  GROUP BY ALL
)
SELECT date_update, CASE WHEN n_stored = 0 THEN 'missing' WHEN n_fresh = 0 THEN 'orphaned' ELSE 'stale' END AS finding,
       * EXCLUDE (date_update)
FROM days
WHERE n_matched < greatest(n_stored, n_fresh)
