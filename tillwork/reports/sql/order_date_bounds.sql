-- The first and the last order time.
SELECT min(order_date) AS min_date, max(order_date) AS max_date FROM store_orders
