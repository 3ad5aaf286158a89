-- The outcome of every raw row when rows are loaded one by one.
WITH products AS (
  SELECT row_seq, source_product_id AS source_id,
         CASE WHEN source_product_id IS NULL OR name IS NULL OR category IS NULL OR price IS NULL
                THEN 'null_field'
              WHEN length(name) > 255 OR length(category) > 100 THEN 'too_long'
              WHEN price < 0 OR TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(12, 2)) IS NULL
                THEN 'out_of_range' END AS fault
  FROM raw_products
), user_fields AS (
  SELECT *,
         CASE WHEN source_user_id IS NULL OR name IS NULL OR email IS NULL OR reg_date IS NULL
                THEN 'null_field'
              WHEN length(name) > 255 OR length(email) > 255 THEN 'too_long' END AS fault
  FROM raw_users
), stored_owners AS (
  SELECT email, arg_min(source_user_id, user_id) AS stored_owner FROM store_users GROUP BY email
), first_owners AS (
  SELECT email, arg_min(source_user_id, row_seq) AS first_owner
  FROM user_fields WHERE fault IS NULL GROUP BY email
), users AS (
  SELECT row_seq, source_user_id AS source_id,
         coalesce(u.fault, CASE WHEN coalesce(stored_owner, first_owner) <> source_user_id
                                THEN 'email_taken' END) AS fault
  FROM user_fields u LEFT JOIN stored_owners USING (email) LEFT JOIN first_owners USING (email)
), judged AS (
  SELECT 'products' AS table_name, * FROM products
  UNION ALL SELECT 'users', * FROM users
  UNION ALL
  SELECT 'orders', row_seq, source_order_id,
         CASE WHEN source_order_id IS NULL OR source_user_id IS NULL OR source_product_id IS NULL
                OR order_date IS NULL OR quantity IS NULL THEN 'null_field'
              WHEN quantity < 1 THEN 'out_of_range'
              WHEN source_user_id NOT IN (
                     SELECT source_user_id FROM store_users
                     UNION SELECT source_id FROM users WHERE fault IS NULL)
                OR source_product_id NOT IN (
                     SELECT source_product_id FROM store_products
                     UNION SELECT source_id FROM products WHERE fault IS NULL) THEN 'orphan' END
  FROM raw_orders
)
SELECT table_name, row_seq, source_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_seq < max(row_seq) OVER (PARTITION BY table_name, source_id, fault)
              THEN 'superseded'
            ELSE 'loaded' END AS outcome
FROM judged
