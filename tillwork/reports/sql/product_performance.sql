-- Every product's sales, rank and share within its category.
WITH figures AS (
  SELECT product_id, category, count(order_id) AS orders, count(DISTINCT user_id) AS buyers,
         coalesce(sum(quantity), 0)::BIGINT AS units_sold,
         coalesce(sum(quantity * price), 0) AS revenue
  FROM store_products LEFT JOIN store_orders USING (product_id)
  GROUP BY product_id, category
)
SELECT * EXCLUDE (overall),
       rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS category_rank,
       ((abs(revenue) * 2000000 + abs(overall) * 100)::HUGEINT
         // nullif(abs(overall) * 200, 0)::HUGEINT
         * sign(revenue) * sign(overall) * 0.01)::DECIMAL(18, 2) AS category_share_pct
FROM (SELECT *, sum(revenue) OVER (PARTITION BY category) AS overall FROM figures)
