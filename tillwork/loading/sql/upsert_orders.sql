-- All resolvable raw orders merged into the store, unchecked.
WITH users AS (
  SELECT source_user_id, user_id FROM store_users
  UNION ALL
  SELECT source_user_id, (SELECT coalesce(max(user_id), 0) FROM store_users)
           + row_number() OVER (ORDER BY min(row_seq))
  FROM raw_users ANTI JOIN store_users USING (source_user_id)
  WHERE source_user_id IS NOT NULL GROUP BY source_user_id
), products AS (
  SELECT source_product_id, product_id FROM store_products
  UNION ALL
  SELECT source_product_id, (SELECT coalesce(max(product_id), 0) FROM store_products)
           + row_number() OVER (ORDER BY min(row_seq))
  FROM raw_products ANTI JOIN store_products USING (source_product_id)
  WHERE source_product_id IS NOT NULL GROUP BY source_product_id
), latest AS (
  SELECT *, min(row_seq) OVER (PARTITION BY source_order_id) AS first_seq
  FROM raw_orders JOIN users USING (source_user_id) JOIN products USING (source_product_id)
  WHERE source_order_id IS NOT NULL
  QUALIFY row_seq = max(row_seq) OVER (PARTITION BY source_order_id)
)
SELECT coalesce(s.order_id, (SELECT coalesce(max(order_id), 0) FROM store_orders)
         + row_number() OVER (PARTITION BY s.order_id ORDER BY first_seq)) AS order_id,
       source_order_id, r.source_user_id, r.source_product_id, r.user_id, r.product_id,
       r.order_date, r.quantity,
       CASE WHEN s.order_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM latest r LEFT JOIN store_orders s USING (source_order_id)
UNION ALL
SELECT *, 'kept' FROM store_orders ANTI JOIN latest USING (source_order_id)
