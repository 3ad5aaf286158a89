-- New, known and kept source ids per batch and table.
WITH sent AS (
  SELECT 'products' AS table_name, batch_id, source_product_id AS id FROM raw_products
  UNION SELECT 'users', batch_id, source_user_id FROM raw_users
  UNION SELECT 'orders', batch_id, source_order_id FROM raw_orders
), seen AS (
  SELECT * FROM sent
  UNION ALL SELECT 'products', NULL, source_product_id FROM store_products
  UNION ALL SELECT 'users', NULL, source_user_id FROM store_users
  UNION ALL SELECT 'orders', NULL, source_order_id FROM store_orders
), grid AS (
  SELECT batch_id, unnest(['products', 'users', 'orders']) AS table_name
  FROM (SELECT DISTINCT batch_id FROM sent)
), counts AS (
  SELECT g.batch_id, g.table_name,
         count(DISTINCT id) FILTER (s.batch_id IS NULL OR s.batch_id < g.batch_id) AS earlier,
         count(DISTINCT id) FILTER (s.batch_id IS NULL OR s.batch_id <= g.batch_id) AS total,
         count(DISTINCT id) FILTER (s.batch_id = g.batch_id) AS own
  FROM grid g LEFT JOIN seen s ON s.table_name = g.table_name
  GROUP BY g.batch_id, g.table_name
)
SELECT batch_id, table_name, total - earlier AS new_ids, own - (total - earlier) AS known_ids,
       total - own AS kept_ids, total AS total_ids
FROM counts
