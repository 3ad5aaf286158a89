-- One verdict per raw batch.
WITH batches AS (
  SELECT batch_id FROM raw_products
  UNION SELECT batch_id FROM raw_users
  UNION SELECT batch_id FROM raw_orders
), sizes AS (
  SELECT batch_id,
         (SELECT count(*) FROM raw_users r WHERE r.batch_id = b.batch_id) AS users,
         (SELECT count(*) FROM raw_products r WHERE r.batch_id = b.batch_id) AS products,
         (SELECT count(*) FROM raw_orders r WHERE r.batch_id = b.batch_id) AS orders
  FROM batches b
), failures AS (
  SELECT batch_id, 1 AS position, 'users_not_empty' AS check_name FROM sizes WHERE users = 0
  UNION SELECT batch_id, 2, 'valid_batch_sizes' FROM sizes WHERE users = 0 OR orders = 0
  UNION SELECT batch_id, 3, 'products_not_empty' FROM sizes WHERE products = 0
  UNION SELECT batch_id, 4, 'orders_not_empty' FROM sizes WHERE orders = 0
  UNION SELECT batch_id, 5, 'unique_user_ids' FROM raw_users
        GROUP BY batch_id, source_user_id HAVING count(*) > 1
  UNION SELECT batch_id, 6, 'unique_product_ids' FROM raw_products
        GROUP BY batch_id, source_product_id HAVING count(*) > 1
  UNION SELECT batch_id, 7, 'unique_order_ids' FROM raw_orders
        GROUP BY batch_id, source_order_id HAVING count(*) > 1
  UNION SELECT batch_id, 8, 'valid_prices' FROM raw_products
        WHERE price IS NULL OR isnan(price) OR price < 0
  UNION SELECT batch_id, 9, 'valid_quantities' FROM raw_orders
        WHERE quantity IS NULL OR quantity < 1
  UNION SELECT batch_id, 10, 'valid_user_refs' FROM raw_orders o ANTI JOIN raw_users u
        ON u.batch_id = o.batch_id AND u.source_user_id IS NOT DISTINCT FROM o.source_user_id
  UNION SELECT batch_id, 11, 'valid_product_refs' FROM raw_orders o ANTI JOIN raw_products p
        ON p.batch_id = o.batch_id AND p.source_product_id IS NOT DISTINCT FROM o.source_product_id
)
SELECT batch_id, count(check_name) = 0 AS passed,
       coalesce(string_agg(check_name, ',' ORDER BY position), '') AS failed_checks,
       users, products, orders
FROM sizes LEFT JOIN failures USING (batch_id)
GROUP BY batch_id, users, products, orders
