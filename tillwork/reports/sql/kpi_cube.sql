-- Headline figures by month and category, by each, and over all.
WITH lines AS (
  SELECT strftime(order_date, '%Y-%m') AS month, category, user_id, quantity * price AS amount
  FROM store_orders JOIN store_products USING (product_id)
), levels AS (
  SELECT 'month_category' AS level, * FROM lines
  UNION ALL SELECT 'month', month, '', user_id, amount FROM lines
  UNION ALL SELECT 'category', '', category, user_id, amount FROM lines
  UNION ALL SELECT 'all', '', '', user_id, amount FROM lines
)
SELECT level, month, category, count(*) AS total_orders,
       count(DISTINCT user_id) AS active_customers, sum(amount) AS revenue,
       (((abs(revenue) * 200)::HUGEINT + total_orders) // nullif(2 * total_orders, 0)
         * sign(revenue) * 0.01)::DECIMAL(38, 2) AS aov
FROM levels
GROUP BY level, month, category
