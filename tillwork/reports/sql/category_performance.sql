-- Units and revenue per category.
SELECT category, sum(quantity)::BIGINT AS units_sold, sum(quantity * price) AS revenue
FROM store_orders JOIN store_products USING (product_id)
GROUP BY category
ORDER BY revenue DESC, category
