-- Monthly category sales once all raw orders have arrived.
WITH latest AS (
  SELECT * FROM raw_orders JOIN store_products USING (source_product_id)
  WHERE source_order_id IS NOT NULL AND source_user_id IS NOT NULL AND order_date IS NOT NULL
    AND quantity >= 1
  QUALIFY row_seq = max(row_seq) OVER (PARTITION BY source_order_id)
)
SELECT date_trunc('month', order_date)::DATE AS month, category, count(*) AS orders,
       sum(quantity)::BIGINT AS units_sold, sum(quantity * price) AS revenue
FROM latest
GROUP BY month, category
