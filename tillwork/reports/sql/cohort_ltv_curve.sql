-- Cumulative revenue per signed-up user.
WITH members AS (
  SELECT user_id, date_trunc('month', registration_date)::DATE AS cohort,
         count(*) OVER (PARTITION BY cohort) AS cohort_size
  FROM store_users
), cells AS (
  SELECT cohort, date_diff('month', cohort, order_date)::INT AS month_number, cohort_size,
         sum(quantity * price) AS revenue
  FROM store_orders JOIN members USING (user_id) JOIN store_products USING (product_id)
  GROUP BY ALL
)
SELECT * EXCLUDE (running), running AS cumulative_revenue,
       (((abs(running) * 200)::HUGEINT + cohort_size) // nullif(2 * cohort_size, 0)
         * sign(running) * 0.01)::DECIMAL(38, 2) AS ltv_per_user
FROM (SELECT *, sum(revenue) OVER (PARTITION BY cohort ORDER BY month_number) AS running FROM cells)
