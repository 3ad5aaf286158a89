-- Source ids that repeat within a batch.
WITH sent AS (
  SELECT 'products' AS table_name, batch_id, source_product_id AS source_id, row_seq,
         dense_rank() OVER (ORDER BY name, category, price) AS version
  FROM raw_products
  UNION ALL
  SELECT 'users', batch_id, source_user_id, row_seq,
         dense_rank() OVER (ORDER BY name, email, reg_date)
  FROM raw_users
  UNION ALL
  SELECT 'orders', batch_id, source_order_id, row_seq,
         dense_rank() OVER (ORDER BY source_user_id, source_product_id, order_date, quantity)
  FROM raw_orders
)
SELECT table_name, batch_id, source_id, count(*) AS copies, count(DISTINCT version) AS versions,
       min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq
FROM sent
GROUP BY table_name, batch_id, source_id
HAVING count(*) > 1
