-- Each category's percentage of all revenue.
WITH categories AS (
  SELECT category, sum(quantity)::BIGINT AS units_sold, sum(quantity * price) AS revenue,
         sum(sum(quantity * price)) OVER () AS overall
  FROM store_orders JOIN store_products USING (product_id)
  GROUP BY category
)
SELECT category, units_sold, revenue AS category_revenue,
       ((abs(revenue) * 2000000 + abs(overall) * 100)::HUGEINT
         // nullif(abs(overall) * 200, 0)::HUGEINT
         * sign(revenue) * sign(overall) * 0.01)::DECIMAL(18, 2) AS revenue_percentage
FROM categories
ORDER BY revenue DESC, category
