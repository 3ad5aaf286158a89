-- The ten best customers of each category.
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY sum(quantity * price) DESC, user_id))::INT
         AS rank,
       user_id, name AS customer, count(*) AS orders, sum(quantity)::BIGINT AS items,
       sum(quantity * price) AS ltv
FROM store_orders JOIN store_products USING (product_id) JOIN store_users USING (user_id)
GROUP BY category, user_id, name
QUALIFY rank <= 10
