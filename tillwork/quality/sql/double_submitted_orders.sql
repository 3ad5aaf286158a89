-- Stored orders that agree in all but their ids.
SELECT user_id, product_id, order_date, quantity, count(*) AS copies,
       min(order_id) AS first_order_id, max(order_id) AS last_order_id
FROM store_orders
GROUP BY user_id, product_id, order_date, quantity
HAVING count(*) > 1
