-- Past revenue at stored and at incoming prices.
WITH usable AS (
  SELECT source_product_id, row_seq, TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(12, 2)) AS cents
  FROM raw_products WHERE price >= 0 AND cents IS NOT NULL
), prices AS (
  SELECT product_id, category, price, coalesce(arg_max(cents, row_seq), price) AS new_price
  FROM store_products LEFT JOIN usable USING (source_product_id)
  GROUP BY product_id, category, price
)
SELECT date_trunc('month', order_date)::DATE AS month, category,
       sum(quantity * price) AS revenue_before, sum(quantity * new_price) AS revenue_after,
       revenue_after - revenue_before AS difference,
       count(*) FILTER (price <> new_price) AS orders_repriced
FROM store_orders JOIN prices USING (product_id)
GROUP BY month, category
