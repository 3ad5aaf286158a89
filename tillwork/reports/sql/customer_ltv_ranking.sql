-- Every buyer's rank, and the revenue of all who rank at least as high.
WITH buyers AS (
  SELECT user_id, count(*) AS total_orders, sum(quantity * price) AS ltv
  FROM store_orders JOIN store_products USING (product_id) JOIN store_users USING (user_id)
  GROUP BY user_id
), ranked AS (
  SELECT *, rank() OVER (ORDER BY ltv DESC) AS customer_rank,
         sum(ltv) OVER (ORDER BY ltv DESC) AS running, sum(ltv) OVER () AS overall
  FROM buyers
)
SELECT user_id, total_orders, ltv AS lifetime_value_ltv, customer_rank,
       running AS cumulative_revenue,
       ((abs(running) * 2000000 + abs(overall) * 100)::HUGEINT
         // nullif(abs(overall) * 200, 0)::HUGEINT
         * sign(running) * sign(overall) * 0.01)::DECIMAL(18, 2) AS cumulative_pct
FROM ranked
