-- The order table after all raw orders. New keys are those of a stream with one micro-batch.
WITH latest AS (
  SELECT *, min(row_seq) OVER (PARTITION BY source_order_id) AS first_seq
  FROM raw_orders
  JOIN store_users USING (source_user_id)
  JOIN store_products USING (source_product_id)
  WHERE source_order_id IS NOT NULL AND order_date IS NOT NULL AND quantity >= 1
  QUALIFY row_seq = max(row_seq) OVER (PARTITION BY source_order_id)
)
SELECT coalesce(s.order_id, (SELECT coalesce(max(order_id), 0) FROM store_orders)
         + row_number() OVER (PARTITION BY s.order_id ORDER BY first_seq)) AS order_id,
       source_order_id, r.source_user_id, r.source_product_id, r.user_id, r.product_id,
       r.order_date, r.quantity
FROM latest r LEFT JOIN store_orders s USING (source_order_id)
UNION ALL
SELECT * FROM store_orders ANTI JOIN latest USING (source_order_id)
