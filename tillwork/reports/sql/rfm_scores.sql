-- Recency, frequency and value scores from 1 to 5.
WITH buyers AS (
  SELECT user_id,
         (max(max(order_date::DATE)) OVER () - max(order_date::DATE))::INT AS recency_days,
         count(*) AS total_orders, sum(quantity * price) AS ltv
  FROM store_orders JOIN store_products USING (product_id)
  GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY ltv) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
