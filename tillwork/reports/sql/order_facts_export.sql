-- One wide, priced row per order.
SELECT order_id, user_id, product_id, order_date, quantity, name AS customer, category, price,
       quantity * price::DECIMAL(38, 2) AS amount,
       date_trunc('month', order_date)::DATE AS order_month,
       date_trunc('month', registration_date)::DATE AS cohort,
       date_diff('month', cohort, order_month)::INT AS month_number
FROM store_orders JOIN store_products USING (product_id) JOIN store_users USING (user_id)
