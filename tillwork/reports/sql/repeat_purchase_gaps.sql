-- Each user's wait for the first order, and the gaps between orders.
WITH gaps AS (
  SELECT user_id, order_date::DATE AS day,
         day - lag(day) OVER (PARTITION BY user_id ORDER BY order_date) AS gap
  FROM store_orders
)
SELECT user_id, count(day) AS total_orders,
       (min(day) - registration_date)::INT AS days_to_first_order,
       median(gap)::DOUBLE AS median_gap_days, max(gap)::INT AS max_gap_days
FROM store_users LEFT JOIN gaps USING (user_id)
GROUP BY user_id, registration_date
