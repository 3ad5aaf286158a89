-- Every buyer's totals once all orders have arrived.
SELECT user_id, name, count(*) AS total_orders, sum(quantity)::BIGINT AS total_items_bought,
       sum(quantity * price) AS lifetime_value_ltv,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM store_orders JOIN store_products USING (product_id) JOIN store_users USING (user_id)
GROUP BY user_id, name
