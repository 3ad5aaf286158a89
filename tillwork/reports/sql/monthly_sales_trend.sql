-- Revenue and orders per month of the season's categories.
SELECT date_trunc('month', order_date)::DATE AS month, sum(quantity * price) AS revenue,
       count(*) AS orders
FROM store_orders JOIN store_products USING (product_id)
WHERE order_date BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-09-30'
  AND category IN ('Garden', 'Lighting', 'Toys')
GROUP BY ALL
ORDER BY month
