-- What one load of all sound raw orders does to each month of the stored orders.
WITH sent AS (
  SELECT source_order_id, source_user_id, source_product_id, order_date, quantity
  FROM raw_orders
  WHERE source_order_id IS NOT NULL AND order_date IS NOT NULL AND quantity >= 1
    AND source_user_id IN (SELECT source_user_id FROM store_users)
    AND source_product_id IN (SELECT source_product_id FROM store_products)
  QUALIFY row_number() OVER (PARTITION BY source_order_id ORDER BY row_seq DESC) = 1
), orders AS (
  SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS earlier,
         coalesce(s.order_date, o.order_date) AS final_date,
         CAST(date_trunc('month', final_date) AS DATE) AS later,
         s.source_user_id <> o.source_user_id OR s.source_product_id <> o.source_product_id
           OR s.order_date <> o.order_date OR s.quantity <> o.quantity AS differs
  FROM store_orders o FULL JOIN sent s USING (source_order_id)
), months AS (
  SELECT earlier AS month FROM orders UNION SELECT later FROM orders
)
SELECT month,
       count(*) FILTER (earlier = month) AS orders_before,
       count(*) FILTER (earlier IS NULL) AS inserted,
       count(*) FILTER (earlier <> month) AS moved_in,
       count(*) FILTER (later <> month) AS moved_out,
       count(*) FILTER (earlier = later AND differs) AS corrected,
       count(*) FILTER (later = month) AS orders_after,
       inserted + moved_in + moved_out + corrected > 0 AS touched,
       min(final_date) FILTER (later = month) AS min_date,
       max(final_date) FILTER (later = month) AS max_date
FROM months JOIN orders ON month IN (earlier, later)
GROUP BY month
