-- Revenue of each of the season's categories.
SELECT category, sum(quantity * price) AS revenue
FROM store_orders JOIN store_products USING (product_id)
WHERE order_date BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-09-30'
  AND category IN ('Garden', 'Lighting', 'Toys')
GROUP BY category
ORDER BY revenue DESC, category
