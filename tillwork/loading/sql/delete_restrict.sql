-- The outcome of each request to delete a product.
SELECT r.source_product_id, p.product_id, count(o.order_id) AS blocking_orders,
       CASE WHEN p.product_id IS NULL THEN 'not_found'
            WHEN count(o.order_id) > 0 THEN 'refused' ELSE 'deleted' END AS outcome
FROM (SELECT DISTINCT source_product_id FROM product_deletions) r
LEFT JOIN store_products p ON p.source_product_id = r.source_product_id
LEFT JOIN store_orders o ON o.product_id = p.product_id
WHERE r.source_product_id IS NOT NULL
GROUP BY r.source_product_id, p.product_id
