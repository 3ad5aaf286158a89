-- The last raw row of each order.
SELECT source_order_id, row_seq, batch_id, source_user_id, source_product_id, order_date, quantity,
       count(*) OVER same_order AS arrivals, min(row_seq) OVER same_order AS first_row_seq
FROM raw_orders
WHERE source_order_id IS NOT NULL
WINDOW same_order AS (PARTITION BY source_order_id)
QUALIFY row_seq = max(row_seq) OVER same_order
