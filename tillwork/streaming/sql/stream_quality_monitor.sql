-- Quality counts per batch once all raw orders have arrived.
SELECT batch_id, count(*) AS row_count,
       count(*) FILTER (source_order_id IS NULL OR source_user_id IS NULL
         OR source_product_id IS NULL OR order_date IS NULL OR quantity IS NULL) AS null_rows,
       count(*) FILTER (quantity IS NULL OR quantity < 1) AS bad_quantities,
       count(*) - count(DISTINCT [source_order_id]) AS repeated_rows,
       min(order_date) AS min_date, max(order_date) AS max_date,
       null_rows + bad_quantities + repeated_rows = 0 AS clean
FROM raw_orders
GROUP BY batch_id
