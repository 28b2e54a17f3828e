-- uses: staged payments
WITH weeks AS (
  SELECT DISTINCT account_number_from AS account, date_trunc('week', date_update)::DATE AS week,
         date_trunc('week', min(date_update) OVER (PARTITION BY account_number_from))::DATE AS cohort_week
  FROM dated_payments
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(*) AS n_active, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT account) AS cohort_size FROM weeks GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
