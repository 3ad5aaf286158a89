-- Daily sales with trailing 30-day figures.
WITH lines AS (
  SELECT order_date::DATE AS sold, user_id, quantity * price AS amount
  FROM store_orders JOIN store_products USING (product_id)
), days AS (
  SELECT unnest(generate_series(min(sold), max(sold), INTERVAL 1 DAY))::DATE AS day FROM lines
)
SELECT day, count(*) FILTER (sold = day) AS orders,
       coalesce(sum(amount) FILTER (sold = day), 0) AS revenue,
       count(sold) AS orders_30d, coalesce(sum(amount), 0) AS revenue_30d,
       count(DISTINCT user_id) AS active_customers_30d
FROM days LEFT JOIN lines ON sold BETWEEN day - 29 AND day
GROUP BY day
