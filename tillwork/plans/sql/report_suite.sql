-- Every figure of the four named reports.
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
), lines AS (
  SELECT user_id, category, quantity, quantity * price AS amount
  FROM store_orders JOIN store_products USING (product_id)
), best AS (
  SELECT source_user_id, count(*) AS orders, sum(quantity)::BIGINT AS items, sum(amount) AS ltv,
         rank() OVER (ORDER BY sum(amount) DESC) AS place
  FROM lines JOIN store_users USING (user_id)
  GROUP BY user_id, source_user_id ORDER BY place, user_id LIMIT 10
), figures AS (
  SELECT 'sales' AS report, 'all' AS label,
         ['total_orders', 'active_customers', 'total_revenue', 'average_order_value'] AS metrics,
         [count(*), count(DISTINCT user_id), sum(amount),
          (((abs(sum(amount)) * 200)::HUGEINT + count(*)) // nullif(2 * count(*), 0)
         * sign(sum(amount)) * 0.01)::DECIMAL(38, 2)] AS numbers
  FROM lines
  UNION ALL
  SELECT 'ltv', source_user_id,
         ['total_orders', 'total_items_bought', 'lifetime_value_ltv', 'customer_rank'],
         [orders, items, ltv, place]
  FROM best
  UNION ALL
  SELECT 'category', category, ['units_sold', 'revenue'], [sum(quantity)::BIGINT, sum(amount)]
  FROM lines GROUP BY category
  UNION ALL
  SELECT 'cohort', strftime(cohort, '%Y-%m') || '/' || month_number,
         ['cohort_size', 'active_users', 'retention_rate_pct'],
         [cohort_size, active_users, retention_rate_pct]
  FROM cells
)
SELECT report, label, unnest(metrics) AS metric, unnest(numbers)::DECIMAL(38, 2) AS value
FROM figures
