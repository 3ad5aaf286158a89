-- The ten best customers of the season's categories.
SELECT (row_number() OVER (ORDER BY sum(quantity * price) DESC, user_id))::INT AS rank,
       name AS customer, count(*) AS orders, sum(quantity)::BIGINT AS items,
       sum(quantity * price) AS ltv
FROM store_orders JOIN store_products USING (product_id) JOIN store_users USING (user_id)
WHERE order_date BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-09-30'
  AND category IN ('Garden', 'Lighting', 'Toys')
GROUP BY user_id, name
ORDER BY rank
LIMIT 10
