-- Source ids whose last raw row is missing from the store or differs from it.
WITH compared AS (
  SELECT 'products' AS table_name, source_product_id AS source_id, row_seq,
         s.product_id IS NULL AS missing,
         concat_ws(',', CASE WHEN r.name IS DISTINCT FROM s.product_name THEN 'name' END,
                   CASE WHEN r.category IS DISTINCT FROM s.category THEN 'category' END,
                   CASE WHEN TRY_CAST(CAST(r.price AS VARCHAR) AS DECIMAL(12, 2))
                             IS DISTINCT FROM s.price THEN 'price' END) AS differing
  FROM raw_products r LEFT JOIN store_products s USING (source_product_id)
  UNION ALL
  SELECT 'users', source_user_id, row_seq, s.user_id IS NULL,
         concat_ws(',', CASE WHEN r.name IS DISTINCT FROM s.name THEN 'name' END,
                   CASE WHEN r.email IS DISTINCT FROM s.email THEN 'email' END,
                   CASE WHEN r.reg_date IS DISTINCT FROM s.registration_date THEN 'reg_date' END)
  FROM raw_users r LEFT JOIN store_users s USING (source_user_id)
  UNION ALL
  SELECT 'orders', source_order_id, row_seq, s.order_id IS NULL,
         concat_ws(',',
           CASE WHEN r.source_user_id IS DISTINCT FROM s.source_user_id THEN 'source_user_id' END,
           CASE WHEN r.source_product_id IS DISTINCT FROM s.source_product_id
                THEN 'source_product_id' END,
           CASE WHEN r.order_date IS DISTINCT FROM s.order_date THEN 'order_date' END,
           CASE WHEN r.quantity IS DISTINCT FROM s.quantity THEN 'quantity' END)
  FROM raw_orders r LEFT JOIN store_orders s USING (source_order_id)
)
SELECT table_name, source_id, row_seq,
       CASE WHEN missing THEN 'missing' ELSE 'different' END AS status,
       CASE WHEN missing THEN '' ELSE differing END AS fields
FROM compared
WHERE source_id IS NOT NULL
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY table_name, source_id)
  AND (missing OR differing <> '')
