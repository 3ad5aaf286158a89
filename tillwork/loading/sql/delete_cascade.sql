-- The users and orders left after the requested users are deleted.
WITH gone AS (SELECT user_id FROM store_users SEMI JOIN user_deletions USING (source_user_id))
SELECT 'users' AS table_name, user_id AS row_id, source_user_id AS source_id, user_id
FROM store_users ANTI JOIN gone USING (user_id)
UNION ALL
SELECT 'orders', order_id, source_order_id, user_id
FROM store_orders ANTI JOIN gone USING (user_id)
