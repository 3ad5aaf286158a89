-- Raw orders whose batch lacks their user or product.
WITH named AS (
  SELECT row_seq, 'user' AS parent, batch_id, source_order_id, source_user_id AS parent_id
  FROM raw_orders
  UNION ALL SELECT row_seq, 'product', batch_id, source_order_id, source_product_id FROM raw_orders
), sent AS (
  SELECT 'user' AS parent, source_user_id AS id, batch_id FROM raw_users
  UNION SELECT 'product', source_product_id, batch_id FROM raw_products
), stored AS (
  SELECT 'user' AS parent, source_user_id AS id FROM store_users
  UNION SELECT 'product', source_product_id FROM store_products
)
SELECT n.row_seq, n.parent, n.batch_id, n.source_order_id, n.parent_id,
       CASE WHEN count(t.id) > 0 THEN 'store'
            WHEN bool_or(s.batch_id < n.batch_id) THEN 'earlier_batch'
            WHEN bool_or(s.batch_id > n.batch_id) THEN 'later_batch'
            ELSE 'nowhere' END AS found_in
FROM named n
LEFT JOIN sent s ON s.parent = n.parent AND s.id IS NOT DISTINCT FROM n.parent_id
LEFT JOIN stored t ON t.parent = n.parent AND t.id = n.parent_id
GROUP BY n.row_seq, n.parent, n.batch_id, n.source_order_id, n.parent_id
HAVING count(*) FILTER (s.batch_id = n.batch_id) = 0
