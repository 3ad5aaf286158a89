-- Monthly category sales, each rebuilt in full, before and after the raw orders.
WITH latest AS (
  SELECT * FROM raw_orders JOIN store_products USING (source_product_id)
  WHERE source_order_id IS NOT NULL AND source_user_id IS NOT NULL AND order_date IS NOT NULL
    AND quantity >= 1
  QUALIFY row_seq = max(row_seq) OVER (PARTITION BY source_order_id)
), states AS (
  SELECT false AS refreshed, product_id, order_date, quantity FROM store_orders
  UNION ALL
  SELECT true, product_id, order_date, quantity
  FROM store_orders ANTI JOIN latest USING (source_order_id)
  UNION ALL
  SELECT true, product_id, order_date, quantity FROM latest
)
SELECT date_trunc('month', order_date)::DATE AS month, category,
       count(*) FILTER (NOT refreshed) AS orders_before,
       coalesce(sum(quantity * price) FILTER (NOT refreshed), 0) AS revenue_before,
       count(*) FILTER (refreshed) AS orders_after,
       coalesce(sum(quantity * price) FILTER (refreshed), 0) AS revenue_after
FROM states JOIN store_products USING (product_id)
GROUP BY month, category
