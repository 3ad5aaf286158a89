-- New, retained, returning and lapsed customers per month.
WITH active AS (
  SELECT DISTINCT user_id, date_trunc('month', order_date)::DATE AS month FROM store_orders
), months AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
  FROM active
), states AS (
  SELECT m.month, bool_or(a.month = m.month) AS this_month,
         bool_or(a.month = m.month - INTERVAL 1 MONTH) AS last_month,
         bool_or(a.month < m.month) AS earlier
  FROM months m JOIN active a ON a.month <= m.month
  GROUP BY m.month, a.user_id
)
SELECT month, count(*) FILTER (this_month) AS active_users,
       count(*) FILTER (this_month AND NOT earlier) AS new_users,
       count(*) FILTER (this_month AND last_month) AS retained_users,
       count(*) FILTER (this_month AND earlier AND NOT last_month) AS returning_users,
       count(*) FILTER (last_month AND NOT this_month) AS lapsed_users
FROM states
GROUP BY month
