-- The ten customers with the highest lifetime value.
SELECT user_id, name, email, count(*) AS total_orders, sum(quantity)::BIGINT AS total_items_bought,
       sum(quantity * price) AS lifetime_value_ltv,
       rank() OVER (ORDER BY sum(quantity * price) DESC) AS customer_rank
FROM store_orders JOIN store_products USING (product_id) JOIN store_users USING (user_id)
GROUP BY user_id, name, email
ORDER BY customer_rank, user_id
LIMIT 10
