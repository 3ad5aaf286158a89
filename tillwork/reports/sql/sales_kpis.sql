-- Headline sales figures. Ratios are taken in whole cents, so that they are rounded once.
WITH totals AS (
  SELECT count(*) AS total_orders, count(DISTINCT user_id) AS active_customers,
         sum(quantity * price) AS total_revenue
  FROM store_orders JOIN store_products USING (product_id)
)
SELECT *,
       (((abs(total_revenue) * 200)::HUGEINT + total_orders) // nullif(2 * total_orders, 0)
         * sign(total_revenue) * 0.01)::DECIMAL(38, 2) AS average_order_value
FROM totals
