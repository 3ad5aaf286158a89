-- What a first and a second unchecked load of the same rows change.
WITH loadable AS (
  SELECT * FROM raw_orders
  WHERE source_user_id IN (
      SELECT source_user_id FROM store_users UNION SELECT source_user_id FROM raw_users)
    AND source_product_id IN (
      SELECT source_product_id FROM store_products UNION SELECT source_product_id FROM raw_products)
), sent AS (
  SELECT 'products' AS table_name, source_product_id AS id, row_seq,
         [name, category, TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(12, 2))::VARCHAR] AS fields
  FROM raw_products
  UNION ALL
  SELECT 'users', source_user_id, row_seq, [name, email, reg_date::VARCHAR] FROM raw_users
  UNION ALL
  SELECT 'orders', source_order_id, row_seq,
         [source_user_id, source_product_id, order_date::VARCHAR, quantity::VARCHAR]
  FROM loadable
), latest AS (
  SELECT * FROM sent WHERE id IS NOT NULL
  QUALIFY row_seq = max(row_seq) OVER (PARTITION BY table_name, id)
), stored AS (
  SELECT 'products' AS table_name, source_product_id AS id,
         [product_name, category, price::VARCHAR] AS fields
  FROM store_products
  UNION ALL
  SELECT 'users', source_user_id, [name, email, registration_date::VARCHAR] FROM store_users
  UNION ALL
  SELECT 'orders', source_order_id,
         [source_user_id, source_product_id, order_date::VARCHAR, quantity::VARCHAR]
  FROM store_orders
), effects AS (
  SELECT table_name,
         CASE WHEN s.id IS NULL THEN 'inserted' WHEN r.id IS NULL THEN 'kept'
              WHEN r.fields IS DISTINCT FROM s.fields THEN 'changed' ELSE 'unchanged' END AS effect
  FROM latest r FULL JOIN stored s USING (table_name, id)
  UNION ALL SELECT unnest(['products', 'users', 'orders']), NULL
), first_load AS (
  SELECT table_name, count(*) FILTER (effect = 'inserted') AS inserted,
         count(*) FILTER (effect = 'changed') AS changed,
         count(*) FILTER (effect = 'unchanged') AS unchanged,
         count(*) FILTER (effect = 'kept') AS kept, count(effect) AS row_count
  FROM effects GROUP BY table_name
)
SELECT 1 AS load_number, * FROM first_load
UNION ALL
SELECT 2, table_name, 0, 0, row_count - kept, kept, row_count FROM first_load
