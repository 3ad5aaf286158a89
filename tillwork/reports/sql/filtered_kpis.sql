-- Headline figures of the season's categories.
SELECT count(*) AS total_orders, count(DISTINCT user_id) AS active_customers,
       sum(quantity * price) AS revenue,
       (((abs(revenue) * 200)::HUGEINT + total_orders) // nullif(2 * total_orders, 0)
         * sign(revenue) * 0.01)::DECIMAL(38, 2) AS aov
FROM store_orders JOIN store_products USING (product_id)
WHERE order_date BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-09-30'
  AND category IN ('Garden', 'Lighting', 'Toys')
