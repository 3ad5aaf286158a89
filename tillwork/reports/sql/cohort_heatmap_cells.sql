-- Retention rates with the cohort as text.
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
)
SELECT cohort::VARCHAR AS cohort, month_number, retention_rate_pct AS retention_pct
FROM cells
ORDER BY cohort, month_number
