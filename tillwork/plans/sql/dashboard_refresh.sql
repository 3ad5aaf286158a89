-- Every figure of the dashboard's default view.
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
  SELECT user_id, category, order_date, quantity, quantity * price AS amount
  FROM store_orders JOIN store_products USING (product_id)
  WHERE order_date <= (SELECT max(order_date)::DATE FROM store_orders)
), best AS (
  SELECT name, count(*) AS orders, sum(quantity)::BIGINT AS items, sum(amount) AS ltv,
         row_number() OVER (ORDER BY sum(amount) DESC, user_id) AS place
  FROM lines JOIN store_users USING (user_id)
  GROUP BY user_id, name QUALIFY place <= 10
), figures AS (
  SELECT 'kpi' AS panel, 'all' AS label,
         ['total_orders', 'active_customers', 'revenue', 'aov'] AS metrics,
         [count(*), count(DISTINCT user_id), sum(amount),
          (((abs(sum(amount)) * 200)::HUGEINT + count(*)) // nullif(2 * count(*), 0)
         * sign(sum(amount)) * 0.01)::DECIMAL(38, 2)] AS numbers
  FROM lines
  UNION ALL
  SELECT 'trend', strftime(order_date, '%Y-%m') AS month, ['revenue', 'orders'],
         [sum(amount), count(*)]
  FROM lines GROUP BY month
  UNION ALL
  SELECT 'category', category, ['revenue'], [sum(amount)] FROM lines GROUP BY category
  UNION ALL
  SELECT 'top_customers', place || ':' || name, ['orders', 'items', 'ltv'], [orders, items, ltv]
  FROM best
  UNION ALL
  SELECT 'cohort', strftime(cohort, '%Y-%m') || '/' || month_number, ['retention_pct'],
         [retention_rate_pct]
  FROM cells
)
SELECT panel, label, metric, coalesce(number, 0)::DECIMAL(38, 2) AS value
FROM (SELECT panel, label, unnest(metrics) AS metric, unnest(numbers) AS number FROM figures)
