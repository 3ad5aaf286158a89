-- Keys that orders would be left holding after the requested deletions.
SELECT 'orders_user_id' AS constraint_name, user_id AS missing_id, count(*) AS violations,
       min(order_id) AS first_order_id
FROM store_orders
WHERE user_id NOT IN (
  SELECT user_id FROM store_users ANTI JOIN user_deletions USING (source_user_id)
)
GROUP BY user_id
UNION ALL
SELECT 'orders_product_id', product_id, count(*), min(order_id)
FROM store_orders
WHERE product_id NOT IN (
  SELECT product_id FROM store_products ANTI JOIN product_deletions USING (source_product_id)
)
GROUP BY product_id
