-- Retention by the month of each buyer's first order.
WITH buyers AS (
  SELECT user_id, date_trunc('month', min(order_date))::DATE AS cohort
  FROM store_orders GROUP BY user_id
), members AS (
  SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size FROM buyers
)
SELECT cohort, cohort_size, date_diff('month', cohort, order_date)::INT AS month_number,
       count(DISTINCT user_id) AS active_users,
       ((20000 * active_users + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(18, 2)
         AS retention_rate_pct
FROM store_orders JOIN members USING (user_id)
GROUP BY cohort, cohort_size, month_number
