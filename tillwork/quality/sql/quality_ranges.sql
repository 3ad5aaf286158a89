-- Raw rows with a bad price or quantity.
SELECT 'products' AS table_name, row_seq, batch_id, source_product_id AS source_id,
       CASE WHEN price IS NULL THEN 'null' WHEN isnan(price) THEN 'nan'
            ELSE 'negative' END AS reason
FROM raw_products
WHERE price IS NULL OR isnan(price) OR price < 0
UNION ALL
SELECT 'orders', row_seq, batch_id, source_order_id,
       CASE WHEN quantity IS NULL THEN 'null' WHEN quantity = 0 THEN 'zero' ELSE 'negative' END
FROM raw_orders
WHERE quantity IS NULL OR quantity < 1
