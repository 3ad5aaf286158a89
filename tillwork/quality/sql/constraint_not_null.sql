-- Nulls in required columns after an unchecked merge.
WITH loadable AS (
  SELECT * FROM raw_orders
  WHERE source_user_id IN (
      SELECT source_user_id FROM store_users UNION SELECT source_user_id FROM raw_users)
    AND source_product_id IN (
      SELECT source_product_id FROM store_products UNION SELECT source_product_id FROM raw_products)
), products AS (
  SELECT source_product_id, name, category, price FROM raw_products
  QUALIFY source_product_id IS NULL OR row_seq = max(row_seq) OVER (PARTITION BY source_product_id)
  UNION ALL
  SELECT source_product_id, product_name, category, price
  FROM store_products ANTI JOIN raw_products USING (source_product_id)
), users AS (
  SELECT source_user_id, name, email, reg_date FROM raw_users
  QUALIFY source_user_id IS NULL OR row_seq = max(row_seq) OVER (PARTITION BY source_user_id)
  UNION ALL
  SELECT source_user_id, name, email, registration_date
  FROM store_users ANTI JOIN raw_users USING (source_user_id)
), merged_orders AS (
  SELECT source_order_id, order_date, quantity FROM loadable
  QUALIFY source_order_id IS NULL OR row_seq = max(row_seq) OVER (PARTITION BY source_order_id)
  UNION ALL
  SELECT source_order_id, order_date, quantity
  FROM store_orders ANTI JOIN loadable USING (source_order_id)
), counts AS (
  SELECT 'products' AS table_name, count(*) AS rows_checked,
         ['source_product_id', 'product_name', 'category', 'price'] AS names,
         [count(source_product_id), count(name), count(category), count(price)] AS filled
  FROM products
  UNION ALL
  SELECT 'users', count(*), ['source_user_id', 'name', 'email', 'registration_date'],
         [count(source_user_id), count(name), count(email), count(reg_date)]
  FROM users
  UNION ALL
  SELECT 'orders', count(*), ['source_order_id', 'order_date', 'quantity'],
         [count(source_order_id), count(order_date), count(quantity)]
  FROM merged_orders
)
SELECT table_name, unnest(names) AS column_name, rows_checked,
       rows_checked - unnest(filled) AS violations
FROM counts
