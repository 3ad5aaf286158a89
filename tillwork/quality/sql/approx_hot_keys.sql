-- Users and products named by at least 1% of the raw orders.
SELECT kind, source_id, count(*) AS estimated_rows
FROM (
  SELECT 'user' AS kind, source_user_id AS source_id FROM raw_orders
  UNION ALL SELECT 'product', source_product_id FROM raw_orders
)
WHERE source_id IS NOT NULL
GROUP BY kind, source_id
HAVING count(*) * 100 >= (SELECT count(*) FROM raw_orders)
