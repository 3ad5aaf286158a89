-- Raw prices in cents, and the fields that do not fit their stored types.
SELECT 'products' AS table_name, row_seq, source_product_id AS source_id, cents AS price,
       concat_ws(',', CASE WHEN length(name) > 255 THEN 'name' END,
                 CASE WHEN length(category) > 100 THEN 'category' END,
                 CASE WHEN p.price IS NOT NULL AND cents IS NULL THEN 'price' END) AS misfits
FROM (SELECT *, TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(12, 2)) AS cents FROM raw_products) p
UNION ALL
SELECT 'users', row_seq, source_user_id, NULL,
       concat_ws(',', CASE WHEN length(name) > 255 THEN 'name' END,
                 CASE WHEN length(email) > 255 THEN 'email' END)
FROM raw_users
