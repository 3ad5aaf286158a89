-- All categories, sold or not.
SELECT category FROM store_products GROUP BY category ORDER BY category
