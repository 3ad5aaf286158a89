-- Rows and source ids in the store, in the raw batches and in both.
WITH ids AS (
  SELECT 'products' AS table_name, 'store' AS stage, source_product_id AS id FROM store_products
  UNION ALL SELECT 'products', 'raw', source_product_id FROM raw_products
  UNION ALL SELECT 'users', 'store', source_user_id FROM store_users
  UNION ALL SELECT 'users', 'raw', source_user_id FROM raw_users
  UNION ALL SELECT 'orders', 'store', source_order_id FROM store_orders
  UNION ALL SELECT 'orders', 'raw', source_order_id FROM raw_orders
), grid AS (
  SELECT table_name, unnest(['store', 'raw', 'both']) AS stage
  FROM (SELECT unnest(['products', 'users', 'orders']) AS table_name)
)
SELECT g.table_name, g.stage, count(i.stage) AS row_count, count(DISTINCT id) AS distinct_ids,
       count(i.stage) - count(id) AS null_ids,
       count(i.stage) - count(DISTINCT id) AS duplicate_rows
FROM grid g LEFT JOIN ids i ON i.table_name = g.table_name AND g.stage IN (i.stage, 'both')
GROUP BY g.table_name, g.stage
