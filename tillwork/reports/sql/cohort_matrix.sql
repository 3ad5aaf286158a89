-- Retention rates as one array per cohort, on a shared axis.
WITH members AS (
  SELECT user_id, date_trunc('month', registration_date)::DATE AS cohort,
         count(*) OVER (PARTITION BY cohort) AS cohort_size
  FROM store_users
), cells AS (
  SELECT cohort, cohort_size, date_diff('month', cohort, order_date)::INT AS month_number,
         count(DISTINCT user_id) AS active_users,
         ((20000 * active_users + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(18, 2)
           AS retention_rate_pct
  FROM store_orders JOIN members USING (user_id)
  GROUP BY cohort, cohort_size, month_number
), grid AS (
  SELECT cohort, unnest((SELECT list(DISTINCT month_number) FROM cells)) AS month_number
  FROM (SELECT DISTINCT cohort FROM cells)
)
SELECT cohort::VARCHAR AS cohort, list(month_number ORDER BY month_number) AS month_numbers,
       list(retention_rate_pct ORDER BY month_number) AS retention_pct
FROM grid LEFT JOIN cells USING (cohort, month_number)
GROUP BY cohort
ORDER BY cohort
