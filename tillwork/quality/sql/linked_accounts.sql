-- Accounts grouped through every email they ever had.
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
)
SELECT account AS source_user_id, min(member) AS group_id, count(*) AS group_size
FROM reach
GROUP BY account
