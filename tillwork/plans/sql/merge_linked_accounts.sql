-- Each user's survivor among their linked accounts, and what they hold before and after the merge.
WITH RECURSIVE holdings AS (
  SELECT DISTINCT source_user_id AS account,
         translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS address
  FROM (SELECT source_user_id, email FROM store_users
        UNION ALL SELECT source_user_id, email FROM raw_users)
  WHERE source_user_id IS NOT NULL
), reach(account, member) AS (
  SELECT DISTINCT account, account FROM holdings
  UNION
  SELECT r.account, b.account
  FROM reach r
  JOIN holdings a ON a.account = r.member AND a.address <> ''
  JOIN holdings b ON b.address = a.address
), held AS (
  SELECT u.user_id, count(o.order_id) AS orders,
         coalesce(sum(o.quantity * p.price::DECIMAL(24, 2)), 0) AS ltv
  FROM store_users u
  LEFT JOIN store_orders o USING (user_id) LEFT JOIN store_products p USING (product_id)
  GROUP BY u.user_id
), heirs AS (
  SELECT u.user_id, s.user_id AS survivor_id,
         CAST(date_trunc('month', u.registration_date) AS DATE) AS cohort_before,
         CAST(date_trunc('month', s.registration_date) AS DATE) AS cohort_after
  FROM store_users u
  JOIN reach r ON r.account = u.source_user_id JOIN store_users s ON s.source_user_id = r.member
  QUALIFY row_number() OVER (PARTITION BY u.user_id ORDER BY s.registration_date, s.user_id) = 1
)
SELECT heirs.*, orders AS orders_before,
       CAST(if(user_id = survivor_id, sum(orders) OVER merged, 0) AS BIGINT) AS orders_after,
       CAST(ltv AS DECIMAL(38, 2)) AS ltv_before,
       CAST(if(user_id = survivor_id, sum(ltv) OVER merged, 0) AS DECIMAL(38, 2)) AS ltv_after
FROM heirs JOIN held USING (user_id)
WINDOW merged AS (PARTITION BY survivor_id)
